"""Stream jobs fed file by file with a stop and restart, against brute-force results over all rows.

Every input row here is made up for the test.  The files hold repeated rows,
rows older than ones already seen arriving later, rescored images, an image
that moves to another bag, NaN scores, re-logged epochs and files delivered
twice.  Each stream processes the first files, stops, and a new query resumes
from the checkpoint to process the rest.
"""

import datetime as dt
import math

import pytest

from bagspark.streaming import bag_votes, batches, image_ingest, run_progress, score_table

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _run_in_two_phases(spark, root, schema, files, start, phase_one=2):
    landing = f"{root}/landing"
    for phase in (files[:phase_one], files[phase_one:]):
        for rows in phase:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, f"{root}/job").awaitTermination()
    return f"{root}/job"


def _num(v):
    return (1, 0.0) if isinstance(v, float) and math.isnan(v) else (0, v)


LOGIT_SCHEMA = "image_id bigint, run_id string, bag_id string, s0 double, s1 double, scored_at timestamp"


@pytest.mark.parametrize("fan", [16, 2])
def test_bag_votes_equal_the_batch_rule(spark, tmp_path, monkeypatch, fan):
    monkeypatch.setattr(batches, "FAN", fan)
    nan = float("nan")
    a = [(1, "r1", "P1", 0.0, 1.0, _t(1)), (1, "r1", "P1", 0.0, 1.0, _t(1)),      # a repeated row
         (2, "r1", "P1", 1.0, 0.0, _t(1)), (4, "r1", "P2", 0.0, nan, _t(2)),
         (5, "r1", "P3", 0.0, 1.0, _t(1)), (6, "r1", "P3", 0.5, 1.0, _t(2)),
         (1, "r2", "P1", 0.0, 1.0, _t(1))]
    b = [(2, "r1", "P1", 0.0, 2.0, _t(3)),                                            # image 2 rescored
         (3, "r1", "P2", 0.0, 1.0, _t(2)), (6, "r1", "P3", 9.0, 2.0, _t(2))]          # same time, larger s1
    c = [(3, "r1", "P2", 5.0, 0.0, _t(1)),                                            # older row arrives late
         (5, "r1", "P2", 3.0, 1.0, _t(4)), (7, "r2", "P9", 1.0, 1.0, _t(5))]          # image 5 moves bag
    job = _run_in_two_phases(spark, str(tmp_path), LOGIT_SCHEMA, [a, b, c],
                             lambda s, r: bag_votes.start_bag_votes(s, r, available_now=True))
    latest = {}
    for image_id, run, bag, s0, s1, at in a + b + c:
        key = (at, _num(s1), _num(s0), bag)
        if (run, image_id) not in latest or key > latest[(run, image_id)][0]:
            latest[(run, image_id)] = (key, bag, int(_num(s1) > _num(s0)))
    want = {}
    for (run, _), (_, bag, positive) in latest.items():
        n, p = want.get((run, bag), (0, 0))
        want[(run, bag)] = (n + 1, p + positive)
    got = {(r["run_id"], r["bag_id"]): (r["n_instances"], r["n_positive"], r["vote"])
           for r in bag_votes.current_bag_votes(spark, job).collect()}
    assert got == {k: (n, p, int(2 * p > n)) for k, (n, p) in want.items()}
    assert ("r1", "P3") in got and got[("r1", "P3")] == (1, 0, 0)


METRIC_SCHEMA = ("run_id string, metric string, epoch int, value double, logged_at timestamp, "
                 "ingested_at timestamp")


@pytest.mark.parametrize("compact_every", [16, 2])
def test_run_progress_takes_the_latest_logged_value(spark, tmp_path, monkeypatch, compact_every):
    monkeypatch.setattr(run_progress, "COMPACT_EVERY", compact_every)
    nan = float("nan")
    a = [("a", "val_accuracy", 0, 0.5, _t(0), _t(1)), ("a", "train_loss", 0, 2.0, _t(0), _t(1)),
         ("a", "val_accuracy", 1, 0.9, _t(2), _t(3)), ("b", "val_accuracy", 0, nan, _t(0), _t(1))]
    b = [("a", "val_accuracy", 2, 0.6, _t(4), _t(5)), ("a", "val_accuracy", 2, 0.6, _t(4), _t(5)),
         ("b", "train_loss", 3, 1.0, _t(3), _t(4))]
    c = [("a", "val_accuracy", 1, 0.7, _t(6), _t(7)),                                # epoch 1 re-logged late
         ("b", "val_accuracy", 1, 0.4, _t(1), _t(8))]
    job = _run_in_two_phases(spark, str(tmp_path), METRIC_SCHEMA, [a, b, c],
                             lambda s, r: run_progress.start_run_progress(s, r, available_now=True))
    lines = a + b + c
    want = {}
    for run in {r[0] for r in lines}:
        mine = [r for r in lines if r[0] == run]
        current = {}
        for _, metric, epoch, value, logged, _ in mine:
            if metric == "val_accuracy":
                key = (logged, _num(value))
                if epoch not in current or key > current[epoch][0]:
                    current[epoch] = (key, value)
        values = [v for _, v in current.values() if not math.isnan(v)]
        want[run] = (max(r[2] for r in mine), max(values) if values else None, len(mine))
    got = {r["run_id"]: (r["last_epoch"], r["best_value"], r["n_lines"])
           for r in run_progress.current_run_progress(spark, job).collect()}
    assert got == want
    assert got["a"][1] == 0.7


FILE_SCHEMA = ("image_id bigint, path string, modified_at timestamp, height int, width int, n_channels int, "
               "mode int, data binary")


@pytest.mark.parametrize("dedup_within", [None, "1 hour"])
def test_image_ingest_handles_each_file_once(spark, tmp_path, dedup_within):
    def row(i, path, h=2, w=2, c=3, data=None):
        return (i, path, _t(i), h, w, c, 16, bytes(h * w * 3) if data is None and h > 0 else data)
    a = [row(1, "/data/trainset/P1/a.jpg"), row(2, "/data/trainset/P1/b.jpg", c=1),
         row(3, "/data/testset/P2/c.png")]
    b = [row(1, "/data/trainset/P1/a.jpg"), row(4, "/data/testset/P2/d.jpg", h=-1, w=-1, data=b"")]
    c = [row(5, "/data/testset/P2/e.jpg"), row(4, "/data/testset/P2/d.jpg", h=-1, w=-1, data=b""),
         row(6, "/data/trainset/P3/f.jpg", data=bytes(5))]
    job = _run_in_two_phases(spark, str(tmp_path), FILE_SCHEMA, [a, b, c],
                             lambda s, r: image_ingest.start_image_ingest(s, r, available_now=True,
                                                                          dedup_within=dedup_within))
    images = image_ingest.ingested_images(spark, job).collect()
    assert sorted((r["image_id"], r["bag_id"], r["cohort"]) for r in images) == [
        (1, "P1", "trainset"), (5, "P2", "testset")]
    rejected = sorted((r["image_id"], r["reason"]) for r in image_ingest.quarantined_files(spark, job).collect())
    assert rejected == [(2, "channels"), (4, "undecodable"), (6, "undecodable")]


def test_image_ingest_deduplicates_without_pixels(spark, tmp_path, monkeypatch):
    batches_seen = []
    monkeypatch.setattr(image_ingest, "_ingest", lambda files, batch_id, root: batches_seen.append(files.columns if files.count() else []))
    spark.createDataFrame([(1, "/data/trainset/P1/a.jpg", _t(1), 2, 2, 3, 16, bytes(12))], FILE_SCHEMA).write.parquet(f"{tmp_path}/in")
    image_ingest.start_image_ingest(spark.readStream.schema(FILE_SCHEMA).parquet(f"{tmp_path}/in"), f"{tmp_path}/job",
                                    available_now=True).awaitTermination()
    assert batches_seen and not any("data" in columns for columns in batches_seen)


def test_image_ingest_of_rows_with_nulls(spark, tmp_path):
    path = "/data/trainset/P1/a.jpg"
    rows = [(1, path, _t(1), 2, 2, 3, 16, None), (2, None, _t(2), 2, 2, 3, 16, bytes(12)), (3, path, None, 2, 2, 3, 16, bytes(12)),
            (4, path, _t(4), None, 2, 3, 16, bytes(12)), (5, path, _t(5), 2, 2, None, 16, b""), (None, path, _t(6), 2, 2, 3, 16, bytes(12)),
            (None, path, _t(6), 2, 2, 3, 16, bytes(12)), (7, "/data/a.png", _t(7), 60_000, 60_000, 3, 16, b"")]
    spark.createDataFrame(rows, FILE_SCHEMA).write.parquet(f"{tmp_path}/in")
    image_ingest.start_image_ingest(spark.readStream.schema(FILE_SCHEMA).parquet(f"{tmp_path}/in"), f"{tmp_path}/job",
                                    available_now=True).awaitTermination()
    accepted = [r["image_id"] for r in image_ingest.ingested_images(spark, f"{tmp_path}/job").collect()]
    rejected = [(r["image_id"], r["reason"]) for r in image_ingest.quarantined_files(spark, f"{tmp_path}/job").collect()]
    assert (sorted(accepted, key=str), rejected) == ([1, 3, 4, None], [(5, "undecodable")])


@pytest.fixture(autouse=True)
def _no_leftover_streams(spark):
    yield
    for q in spark.streams.active:
        q.stop()


@pytest.mark.parametrize("fan", [16, 2])
def test_score_table_counts_each_delivery_once(spark, tmp_path, monkeypatch, fan):
    monkeypatch.setattr(batches, "FAN", fan)
    root = str(tmp_path / "scores")
    want = {}
    for batch in range(7):
        rows = [(i % 5, "r", f"P{(i + batch) % 3}", 0.0, float((i * 7 + batch) % 4), _t((batch * 5 + i) % 9)) for i in range(8)]
        for _ in range(2):                     # every batch is delivered again after a restart
            score_table._merge(spark.createDataFrame(rows, LOGIT_SCHEMA), batch, root)
        for image, run, bag, s0, s1, at in rows:
            best, n = want.get((run, image), (None, 0))
            key = (at, s1, s0, bag)
            want[(run, image)] = (key if best is None else max(best, key), n + 1)
    got = {(r.run_id, r.image_id): ((r.scored_at, r.s1, r.s0, r.bag_id), r.n_versions)
           for r in score_table.current_scores(spark, root).collect()}
    assert got == want
    assert len(batches.batch_versions(spark, f"{root}/scores/level=2")) == (1 if fan == 2 else 0)
    votes = bag_votes.current_bag_votes(spark, root).collect()
    assert sum(r.n_instances for r in votes) == len(want)


@pytest.mark.parametrize("compact_every", [16, 1])
def test_a_replayed_progress_batch_counts_once(spark, tmp_path, monkeypatch, compact_every):
    monkeypatch.setattr(run_progress, "COMPACT_EVERY", compact_every)
    root = str(tmp_path / "progress")
    lines = spark.createDataFrame([("a", "val_accuracy", 0, 0.5, _t(0)), ("a", "train_loss", 0, 1.0, _t(0))],
                                  "run_id string, metric string, epoch int, value double, logged_at timestamp")
    run_progress._merge(lines, 0, root, "val_accuracy")
    run_progress._merge(lines, 0, root, "val_accuracy")      # the same batch delivered again after a restart
    later = spark.createDataFrame([("a", "val_accuracy", 1, 0.8, _t(1))], lines.schema)
    run_progress._merge(later, 1, root, "val_accuracy")
    got = [tuple(r) for r in run_progress.current_run_progress(spark, root).collect()]
    assert got == [("a", 1, 0.8, 3)]
