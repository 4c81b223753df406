import hashlib
import itertools
import random
import re

from bagspark.llm.conversations import apply_repairs, fingerprints, plan_repairs
from bagspark.llm.jobs import repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns):
    """The first fault of each turn, given as (role, text)."""
    seen = set()
    for role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        yield "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))


def every_repair(turns, most):
    """All edits of up to ``most`` inserts that give a sound conversation: cost, audit, repaired turns."""
    found = list(faults(turns))
    for gaps in itertools.product(range(3), repeat=len(turns) + 1):
        if sum(gaps) > most:
            continue
        for edits in itertools.product("KRD", repeat=len(turns)):
            audit = "".join("I" * g + e for g, e in zip(gaps, (*edits, ""), strict=True))
            for roles in itertools.product("ua", repeat=audit.count("I") + audit.count("R")):
                new, rows, out, cost, fits = iter(roles), iter(zip(turns, found, strict=True)), [], 0, True
                for edit in audit:
                    if edit == "I":
                        out.append((next(new), ""))
                        cost += 3
                        continue
                    (role, text), fault = next(rows)
                    if edit == "D":
                        cost += 4
                        continue
                    fits = fits and fault not in ("blank", "duplicate")
                    cost += 3 * (fault == "truncated") + 3 * (edit == "R")
                    out.append((next(new) if edit == "R" else role, text))
                if fits and SOUND.fullmatch("".join(r[:1] or "-" for r, _ in out)):
                    yield cost, audit, [({"u": "user", "a": "assistant"}.get(r, r), t) for r, t in out]


def test_equals_trying_every_repair(spark):
    # Made-up chat turns.
    rng, rows, expected = random.Random(1), [], {}
    for conv in range(120):
        turns = [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["Hi.", "Yes!", "No", " \n", "Why? ", "é."])) for _ in range(rng.randrange(1, 5))]
        turns = sorted(turns) if conv % 9 == 0 else turns
        rows += [(conv, None if conv % 9 == 0 and n == 0 else n * 2, role, text, "clash") for n, (role, text) in enumerate(turns)]
        expected[conv] = (turns, *min(every_repair(turns, 3), key=lambda x: x[:2]))
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, cost string").repartition(4)
    plan = plan_repairs(df).cache()
    for r in plan.collect():
        turns, cost, audit, _ = expected[r.conv_id]
        kinds = list(faults(turns))
        assert (r.cost, r.audit) == (cost, audit), turns
        assert [r.blank, r.duplicate, r.truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in itertools.pairwise(turns))
    repaired = {}
    for r in sorted(apply_repairs(df, plan).collect(), key=lambda r: (r.conv_id, r.turn)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {c: e[3] for c, e in expected.items() if e[3]}
    digests = {r.conv_id: r.repaired_sha256 for r in fingerprints(apply_repairs(df, plan)).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest() for c, turns in repaired.items()}


def test_long_conversation(spark):
    # Made-up chat turns: the answer to every tenth question is lost.
    rows = [(7, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(3001) if n % 20 != 1]
    [r] = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert (r.gaps, r.illegal, r.cost) == (150, 150, 151 * 3) and r.audit.count("I") == 151 and r.audit.endswith("KI")


def test_nulls_repeated_rows_and_missing_conversations(spark):
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 4, None, None), (1, 7, "assistant", "Yes."), (None, 1, "user", "Who?")]
    known = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    one, two = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), known).orderBy("conv_id").collect()
    assert tuple(one)[:8] == (1, 2, 1, 1, 0, 3, 8, "KDDK")
    assert tuple(two) == (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert plan_repairs(none).collect() == [] and repair_conversations(none, none).collect() == []
