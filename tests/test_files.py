"""Readers of the original file layouts: exact round trips and decoded images.

Tables are written out in the original layouts (annotation and assignment
CSV files with their own header case and column order, one headerless file
per run and metric, bag folders of image files) and read back.  The image
files are small PNG pictures of random colours made up for the test, named
``*.jpg`` as the decoder goes by content; a corrupt file, a text file, an
empty bag folder and a folder that is not a bag are among them.
"""

import math
import os
import struct
import warnings
import zlib

import pandas as pd
import pytest


@pytest.fixture(scope="module")
def sf0001():
    from tests.helpers import scale_dir
    return scale_dir("sf0.001")


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def _png(width, height, rgb):
    """An 8-bit RGB PNG file of row-major RGB bytes."""
    raw = b"".join(b"\x00" + bytes(rgb[y * width * 3:(y + 1) * width * 3]) for y in range(height))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.fixture(scope="module")
def bag_folders(tmp_path_factory):
    import random
    rng = random.Random(11)
    root = tmp_path_factory.mktemp("data") / "trainset"
    pictures = {}
    for rel, (w, h) in {"P1/a.jpg": (5, 4), "P1/b.jpg": (3, 3), "P2/c.jpg": (6, 2), "X9/d.jpg": (2, 2)}.items():
        rgb = [rng.randrange(256) for _ in range(w * h * 3)]
        os.makedirs(root / os.path.dirname(rel), exist_ok=True)
        (root / rel).write_bytes(_png(w, h, rgb))
        pictures[rel] = (w, h, rgb)
    (root / "P2" / "broken.jpg").write_bytes(b"not an image at all")
    (root / "P2" / "notes.txt").write_text("made-up notes, not an instance")
    os.makedirs(root / "P3", exist_ok=True)
    return root, pictures


@pytest.mark.parametrize("single_file", [True, False])
def test_prediction_csv_has_header_and_sorted_ids(spark, tmp_path, single_file):
    import glob

    from bagspark.sources.sinks import write_predictions_csv
    rows = [(f"P{i}", i % 2) for i in (5, 12, 1, 40, 3, 7, 100, 2)]
    df = spark.createDataFrame(rows, "Id string, Predicted int").repartition(3)
    path = str(tmp_path / "submission")
    write_predictions_csv(df, path, single_file=single_file)
    parts = sorted(glob.glob(f"{path}/part-*.csv"))
    assert len(parts) == 1 if single_file else len(parts) >= 1
    lines = []
    for part in parts:
        with open(part) as f:
            text = f.read().splitlines()
        assert text[0] == "Id,Predicted"
        lines += text[1:]
    assert lines == [f"{i},{p}" for i, p in sorted(rows)]
