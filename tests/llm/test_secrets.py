"""All credentials here are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from bagspark.llm import secrets

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
HEX = "0123456789abcdef0123456789abcdef"
OPAQUE = "Zx81kQpLmN0rTvWy2bCdEfGh3jKlMnPq"


def brute_force(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    return [
        f'é😀 token = "{HEX}" and API_KEY: abcdef', f"{HEX}{HEX} x AKIA{'B7' * 8} AKIAAKIA{'C' * 12} AKIASHORT", "secret=token: abcdefgh passwd='abc' password=abcde.",
        "token==abcdefg; Secret:'x-y_z/+=' tokentoken:  123456", None, "", "no credentials at all", f"ſecret=abcdefg {'abcdef0' * 3} {'a' * 24}",
        f"key {OPAQUE} end", f"shared {HEX[::-1]}", "password=hunter2hunter2\n" * 50, "token: " + "f" * 30_000]


@pytest.fixture(scope="module")
def docs(spark, rows):
    shared = [(100 + i, f"example {OPAQUE[::-1]} or token=EXAMPLE123", f"o{i}") for i in range(6)]
    return spark.createDataFrame([(i, t, f"o{i % 3}") for i, t in enumerate(rows)] + [(3, rows[3], "o0")] + shared, "doc_id long, text string, owner string").cache()


def test_named_spans_equal_python_regular_expressions(docs, rows):
    found = secrets.find_secrets(docs, F.col("owner"), F.col("doc_id"))
    joined = docs.where("doc_id < 100").select("doc_id", secrets.row_key().alias("key")).join(found, "key", "left").collect()
    assert len(joined) == len(rows) + 1
    for r in joined:
        assert [(s.start, s.kind, s.end) for s in r.spans or [] if s.named] == brute_force(rows[r.doc_id]), r.doc_id


def test_owners_tell_examples_from_live_values(docs):
    found = secrets.find_secrets(docs, F.col("owner"), F.col("doc_id"), example_owners=5)
    by = {r.doc_id: r.spans for r in docs.select("doc_id", secrets.row_key().alias("key")).join(found, "key").collect()}
    assert [(s.kind, s.example) for s in by[8]] == [(3, False)]
    assert [(s.kind, s.example) for s in by[101]] == [(0, True)]


def test_every_owner_of_a_repeated_row_counts(spark):
    text = "token=EXAMPLE123"
    docs = spark.createDataFrame([(1, text, f"o{i}") for i in range(6)] + [(2, text, "o1")], "doc_id long, text string, owner string")
    found = secrets.find_secrets(docs, F.col("owner"), F.col("doc_id"), example_owners=6).collect()
    assert [[(s.start, s.end, s.example) for s in r.spans] for r in found] == [[(0, 16, True)]] * 2


def test_redaction(docs):
    found = secrets.find_secrets(docs, F.col("owner"), F.col("doc_id"))
    got = {r.doc_id: r.text for r in secrets.redact(docs, found).collect()}
    assert got[0] == 'é😀 [secret]" and [secret]'
    assert got[4] is None and got[5] == "" and got[6] == "no credentials at all"
    assert got[10] == "[secret]\n" * 50
    assert got[102].endswith("or [example]")
    assert secrets.redact(docs, found).count() == docs.count()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, owner string")
    found = secrets.find_secrets(none, F.col("owner"), F.col("doc_id"))
    assert found.collect() == [] and secrets.redact(none, found).collect() == []


def test_a_text_without_a_match_is_searched_once_for_each_kind(docs):
    plan = secrets.find_candidates(docs, F.col("owner"), F.col("doc_id"))._jdf.queryExecution().optimizedPlan().toString()
    guarded = re.compile(r"CASE WHEN RLIKE\(.*? END", re.DOTALL)
    assert len(guarded.findall(plan)) == len(secrets.KINDS)
    assert not re.search(r"split\(|regexp_extract_all\(", guarded.sub("", plan))
