import re
from collections import Counter

from bagspark.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    phrases = Counter(zip(words, words[1:], words[2:], strict=False))
    again = {i + k for i in range(len(words) - 2) if phrases[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(text.count(c) for c in "#*$%&|<>"), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again), "n_upper": len(re.findall("[A-Z]", text)), "n_letters": len(re.findall("[A-Za-z]", text))}


def test_measures_equal_counting_by_hand(documents, texts):
    measured = quality.measure(documents)
    assert measured.schema["n_words"].dataType.simpleString() == "bigint"
    got = {r.doc_id: {m: r[m] for m in quality.MEASURES} for r in measured.collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_bits_policies_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [good, "short", "# " * 60, good + " #" * 40, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = quality.judge(quality.measure(docs)).cache()
    bits = {r.doc_id: {name for k, name in enumerate(quality.RULES) if r.failed_rules >> k & 1} for r in ledger.collect()}
    assert bits == {0: set(), 1: {"too_few_words"}, 2: {"repeated_phrases", "many_symbols", "odd_word_length"},
                    3: {"many_symbols"} | ({"repeated_phrases"} if 100 * 40 > 50 * 100 else set()), 4: {"too_few_words"}}
    assert [r.doc_id for r in quality.apply_policy(ledger, quality.STRICT).collect()] == [0]
    assert sorted(r.doc_id for r in quality.apply_policy(ledger, quality.BASE).collect()) == [0, 3]
    found = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality.ablation(ledger, quality.STRICT).collect()}
    assert found["too_few_words"] == (2, 2) and found["many_symbols"] == (2, 1) and found["mostly_capitals"] == (0, 0)
    ledger.unpersist()


def test_empty_table(spark):
    assert quality.measure(spark.createDataFrame([], "doc_id long, text string")).collect() == []
