"""Every text job and pipeline stage on small tables with nulls, repeated rows and clashing names, and on empty ones.

Pages, credentials and texts are made up for the test.
"""

import re
import zlib

import pytest

import corpus_pipeline
from bagspark.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, first string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows(texts):
    passage = "once upon a benchmark there were exactly ten words here now"
    own = [*texts, f"{texts[6]} {passage}", "password = hunter2hunter2 " * 3, passage]
    found = [(i, t, "en", f"s{i % 3}" if i % 5 else None, None if t is None else len(t), True, "x") for i, t in enumerate(own)]
    return [*found, found[7], found[0], (None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("b1", "Once upon a benchmark there were exactly TEN words here."), ("b2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    pages = [(i, f"http://h{i % 2}.example/", None if i == 3 else f"<body><p>Menu</p><article><p>Text {i}</p></article></body>") for i in range(12)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark", "pages"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


JOBS = {"shard_documents": "slot", "join_similar": "component_id", "scan_secrets": "base_sha256", "judge_quality": "kept", "remove_repeats": "kept_sha256",
        "remove_shared_strings": "n_spans", "find_contamination": "items_sha256", "pack_documents": "sequence_id", "write_tokens": "ids_crc32"}


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_every_row(spark, folder, empty, rows, name):
    got = getattr(jobs, name)(spark, folder).collect()
    ids = [r.doc_id for r in got if name != "pack_documents" or r.piece == 0]
    assert sorted(ids, key=str) == sorted((r[0] for r in rows), key=str)
    assert JOBS[name] in got[0].__fields__ and getattr(jobs, name)(spark, empty).collect() == []


def test_columns_of_jobs(spark, folder, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    for r in jobs.shard_documents(spark, folder).collect():
        assert (r.size, r.text_crc32, r.law) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()), "rows")
    for r in jobs.judge_quality(spark, folder).collect():
        words = WORD.findall(texts[r.doc_id])
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words))) and not (r.kept and r.base_failed)
    found = {r.doc_id: r for r in jobs.find_contamination(spark, folder).collect()}
    last = len(texts) - 2  # the benchmark passage alone
    assert found[last].n_hit == 10 and found[last].n_items == 1 and found[last].contaminated and not found[0].contaminated
    assert {r.doc_id: r.n_assign for r in jobs.scan_secrets(spark, folder).collect()}[last - 1] == 3


def test_pages_job(spark, folder, empty):
    got = {r.page_id: r.text for r in jobs.extract_pages(spark, folder).collect()}
    assert got == {i: "" if i == 3 else f"Text {i}" for i in range(12)}
    assert jobs.extract_pages(spark, empty).collect() == []


def test_pipeline_stages(spark, folder, empty, rows):
    for tables in (folder, empty):
        docs = spark.read.parquet(f"{tables}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, tables)
            assert tuple(kept.columns) == corpus_pipeline.COLUMNS, name
            assert kept.count() <= docs.count(), name
        packed = corpus_pipeline.run(spark, tables).collect()
        assert bool(packed) == (tables == folder)
    once = [r.text for r in corpus_pipeline.near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()]
    assert once.count(rows[6][1]) == 1
    clean = {r.doc_id: r.text for r in corpus_pipeline.benchmark_passages(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()}
    assert "benchmark" not in clean[len({r[0] for r in rows}) - 2]
    safe = corpus_pipeline.secret_scan(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert safe.where("text like '%hunter2%'").count() == 0
