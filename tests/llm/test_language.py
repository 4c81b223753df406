import os
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from bagspark.llm import jobs, language


def test_forward_backward_equals_summing_over_all_paths():
    rng = np.random.default_rng(1)
    scores, move = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    first, sizes = np.array([0, 4, 5]), np.array([4, 1, 4])
    chance, expected = language.marginals(scores, move, first, sizes)
    exact, pairs = np.zeros((9, 3)), np.zeros((3, 3))
    for f, n in zip(first, sizes, strict=True):
        paths = list(product(range(3), repeat=n))
        weight = np.array([np.exp(sum(scores[f + t, k] for t, k in enumerate(p)) + sum(move[a, b] for a, b in zip(p, p[1:], strict=False))) for p in paths])
        for p, w in zip(paths, weight / weight.sum(), strict=True):
            for t, k in enumerate(p):
                exact[f + t, k] += w
            for a, b in zip(p, p[1:], strict=False):
                pairs[a, b] += w
    assert np.allclose(chance, exact) and np.allclose(expected, pairs)


@pytest.fixture(scope="module")
def model():
    one, two = "the house with thing that thorn", "der schnee nicht schön über straße"
    return language.fit([one * 3 + f" {k}" for k in range(20)] + [two * 3 for _ in range(20)], ["en"] * 20 + ["de"] * 20)


def test_words_of_a_mixed_line_and_odd_texts(model):
    texts = pa.array([None, "", "12 !!", "the thing that thorn", "schön straße\nnicht", "日本", "…", "the " * 5000 + "nicht"])
    found, score = model.predict(texts)
    assert found[:3] == ["und"] * 3 and found[3:5] == ["en", "de"] and found[5] in ("en", "de") and found[6:] == ["und", "en"]
    assert ((score >= 0) & (score <= 1)).all() and score[3] > 0.8


def test_no_labels():
    assert language.fit([], []).predict(pa.array(["text", None])) [0] == ["und", "und"]


def test_held_out_accuracy(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.doc_id: r for r in jobs.predict_language(spark, folder, 100).collect()}
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()
    assert len(got) == len(truth) and all(got[r.doc_id].held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in truth)
    held = [got[r.doc_id].lang_pred == r.lang for r in truth if got[r.doc_id].held_out and r.lang]
    assert np.mean(held) > 0.97


def test_samples_take_rows_without_an_id(spark):
    rows = [(None, "one", "en"), (None, "two", "en"), (3, "drei", "de"), (4, None, "de"), (5, "x", None)]
    texts, langs = language.sample_labelled(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 10)
    assert texts == ["drei", "one", "two"] and langs == ["de", "en", "en"]
