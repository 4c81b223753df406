"""Image-table jobs against per-pixel Python references on a small image table the test builds.

The table holds usable images of several sizes and odd rows that every job
must leave out: an undecodable file, a grey image, a short byte buffer, a
wrong extension (also in upper case), a folder that is not a bag and null
bytes.  Pixel values are random bytes made up for the test.
"""

import datetime as dt
import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bagspark.plans import imaging as IMG
from bagspark.sources.tables import pixel_batches

BACKGROUND = (255, 229, 202)
MEAN = (0.485, 0.456, 0.406)
STD = (0.229, 0.224, 0.225)


def _bytes(rng, h, w, constant=None):
    if constant is not None:
        return bytes(constant * (h * w))
    return bytes(rng.randrange(256) for _ in range(h * w * 3))


def _stained(rng, h, w):
    """Pale, low-saturation background with a saturated blob: a cell-like picture."""
    out = bytearray()
    cy, cx, r = h / 2, w / 2, min(h, w) / 3
    for y in range(h):
        for x in range(w):
            if (y - cy) ** 2 + (x - cx) ** 2 <= r * r or rng.random() < 0.05:
                out += bytes((rng.randrange(150, 255), rng.randrange(0, 60), rng.randrange(100, 200)))
            else:
                g = rng.randrange(200, 240)
                out += bytes((g, g + rng.randrange(0, 10), g + rng.randrange(0, 10)))
    return bytes(out)


@pytest.fixture(scope="module")
def image_folder(spark, tmp_path_factory):
    rng = random.Random(5)
    when = dt.datetime(2024, 1, 1)
    rows = []

    def add(image_id, path, h, w, c, data):
        rows.append((image_id, path, when, h, w, c, 16, data))

    add(1, "/data/trainset/P1/a.jpg", 5, 7, 3, _bytes(rng, 5, 7))
    add(2, "/data/testset/P2/b.jpg", 6, 6, 3, _stained(rng, 6, 6))
    add(3, "/data/trainset/P1/broken.jpg", -1, -1, 3, b"")
    add(4, "/data/trainset/P1/grey.jpg", 4, 4, 1, bytes(16))
    add(5, "/data/trainset/P3/short.jpg", 4, 4, 3, bytes(40))
    add(6, "/data/trainset/P3/c.png", 4, 4, 3, _bytes(rng, 4, 4))
    add(7, "/data/trainset/X3/d.jpg", 4, 4, 3, _bytes(rng, 4, 4))
    add(8, "/data/trainset/P4/copy.jpg", 5, 7, 3, rows[0][7])
    add(9, "/data/trainset/P4/flat.jpg", 4, 5, 3, _bytes(rng, 4, 5, constant=(10, 200, 30)))
    add(10, "/data/testset/P5/tiny.jpg", 1, 1, 3, _bytes(rng, 1, 1))
    add(11, "/data/trainset/P5/e.JPG", 4, 4, 3, _bytes(rng, 4, 4))
    add(12, "/data/trainset/P5/null.jpg", 4, 4, 3, None)
    for i in range(13, 53):
        h, w = rng.randrange(8, 13), rng.randrange(8, 13)
        cohort = "trainset" if i % 3 else "testset"
        add(i, f"/data/{cohort}/P{10 + i % 7}/img{i}.jpg", h, w, 3, _stained(rng, h, w))
    folder = str(tmp_path_factory.mktemp("images"))
    schema = ("image_id bigint, path string, modified_at timestamp, height int, width int, n_channels int, "
              "mode int, data binary")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/image_files.parquet")
    usable = {r[0]: r for r in rows if r[0] in (1, 2, 8, 9, 10) or r[0] >= 13}
    return folder, usable


def _rgb(row):
    """Channel-first nested lists [c][y][x] of RGB byte values from a BGR row."""
    _, _, _, h, w, _, _, data = row
    return [[[data[(y * w + x) * 3 + (2 - c)] for x in range(w)] for y in range(h)] for c in range(3)]


def _flat(chw):
    return [v for ch in chw for line in ch for v in line]


def _collect(df):
    return {r["image_id"]: r for r in df.collect()}


def _close_lists(a, b, tol=1e-4):
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-6, abs_tol=tol) for x, y in zip(a, b))


def test_channels_first_keeps_only_usable_images(spark, image_folder):
    folder, usable = image_folder
    got = _collect(IMG.to_channels_first(spark, folder))
    assert set(got) == set(usable)
    for i, row in usable.items():
        assert (got[i]["height"], got[i]["width"]) == (row[3], row[4])
        assert got[i]["pixels"] == [float(v) for v in _flat(_rgb(row))]


@pytest.mark.parametrize("rescale", [False, True])
def test_normalize_per_channel(spark, image_folder, rescale):
    folder, usable = image_folder
    got = _collect(IMG.normalize_images(spark, folder, rescale=rescale))
    assert set(got) == set(usable)
    for i, row in usable.items():
        rgb = _rgb(row)
        want = [((v / 255.0 if rescale else v) - MEAN[c]) / STD[c]
                for c in range(3) for line in rgb[c] for v in line]
        assert _close_lists(got[i]["pixels"], want)


def test_center_crop_offsets_round_half_to_even(spark, image_folder):
    folder, usable = image_folder
    size = 4
    got = _collect(IMG.center_crop(spark, folder, size=size))
    assert set(got) == {i for i, r in usable.items() if r[3] >= size and r[4] >= size}
    for i, r in got.items():
        row = usable[i]
        top, left = round((row[3] - size) / 2), round((row[4] - size) / 2)
        rgb = _rgb(row)
        want = [rgb[c][y][x] for c in range(3) for y in range(top, top + size) for x in range(left, left + size)]
        assert r["size"] == size and r["pixels"] == [float(v) for v in want]


def test_random_flips_match_their_flags(spark, image_folder):
    folder, usable = image_folder
    first = _collect(IMG.random_flips(spark, folder, seed=3, epoch=1))
    again = _collect(IMG.random_flips(spark, folder, seed=3, epoch=1))
    other = _collect(IMG.random_flips(spark, folder, seed=3, epoch=2))
    train = {i for i, r in usable.items() if r[1].startswith("/data/trainset/")}
    assert set(first) == train
    assert {i: (r["hflip"], r["vflip"]) for i, r in first.items()} == \
        {i: (r["hflip"], r["vflip"]) for i, r in again.items()}
    assert {i: (r["hflip"], r["vflip"]) for i, r in first.items()} != \
        {i: (r["hflip"], r["vflip"]) for i, r in other.items()}
    for i, r in first.items():
        rgb = _rgb(usable[i])
        h, w = usable[i][3], usable[i][4]
        want = [[[rgb[c][h - 1 - y if r["vflip"] else y][w - 1 - x if r["hflip"] else x] for x in range(w)]
                 for y in range(h)] for c in range(3)]
        assert r["epoch"] == 1 and r["pixels"] == [float(v) for v in _flat(want)]


def test_random_rotation_turns_counter_clockwise(spark, image_folder):
    folder, usable = image_folder
    got = _collect(IMG.random_rotation(spark, folder, seed=3, epoch=0))
    assert {r["angle"] for r in got.values()} <= {0, 90, 180, 270}
    assert len({r["angle"] for r in got.values()}) > 1
    for i, r in got.items():
        grid = _rgb(usable[i])
        for _ in range(r["angle"] // 90):
            h, w = len(grid[0]), len(grid[0][0])
            grid = [[[ch[j][w - 1 - y] for j in range(h)] for y in range(w)] for ch in grid]
        assert (r["height"], r["width"]) == (len(grid[0]), len(grid[0][0]))
        assert r["pixels"] == [float(v) for v in _flat(grid)]


def _saturation(rgb):
    h, w = len(rgb[0]), len(rgb[0][0])
    out = []
    for y in range(h):
        for x in range(w):
            vals = [rgb[c][y][x] for c in range(3)]
            hi, lo = max(vals), min(vals)
            out.append(0.0 if hi == 0 else (hi - lo) / hi)
    return out


def _two_means(values):
    lo, hi = min(values), max(values)
    if lo == hi:
        return [False] * len(values)
    prev = None
    for _ in range(10):
        assign = [abs(v - hi) < abs(v - lo) for v in values]
        if assign == prev:
            break
        upper = [v for v, a in zip(values, assign) if a]
        lower = [v for v, a in zip(values, assign) if not a]
        if upper:
            hi = sum(upper) / len(upper)
        if lower:
            lo = sum(lower) / len(lower)
        prev = assign
    return assign


def test_foreground_masks_two_means_of_saturation(spark, image_folder):
    folder, usable = image_folder
    got = _collect(IMG.foreground_masks(spark, folder))
    assert set(got) == set(usable)
    for i, r in got.items():
        want = _two_means(_saturation(_rgb(usable[i])))
        assert r["mask"] == want and r["area"] == sum(want)
    assert got[9]["area"] == 0 and got[10]["area"] == 0


def test_replace_background_paints_outside_the_mask(spark, image_folder):
    folder, usable = image_folder
    got = _collect(IMG.replace_background(spark, folder))
    for i, r in got.items():
        rgb = _rgb(usable[i])
        mask = _two_means(_saturation(rgb))
        h, w = usable[i][3], usable[i][4]
        want = [rgb[c][p // w][p % w] if mask[p] else BACKGROUND[c] for c in range(3) for p in range(h * w)]
        assert r["pixels"] == [float(v) for v in want]


def _components(cells, h, w):
    """4-connected components of a set of (y, x) cells by breadth-first search."""
    seen, comps = set(), []
    for start in sorted(cells):
        if start in seen:
            continue
        comp, queue = [], [start]
        seen.add(start)
        while queue:
            y, x = queue.pop()
            comp.append((y, x))
            for n in ((y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)):
                if n in cells and n not in seen:
                    seen.add(n)
                    queue.append(n)
        comps.append(comp)
    return comps


def _hull_cells(cells, h, w):
    """Cells whose centres lie in the convex hull of the outer edge midpoints of ``cells`` (in half pixels)."""
    pts = np.array([(2 * y + dy, 2 * x + dx) for y, x in cells for dy, dx in ((1, 0), (-1, 0), (0, 1), (0, -1))
                    if (y + dy, x + dx) not in cells])
    inside = {(y, x) for y in range(h) for x in range(w)}
    for a in pts:
        for b in pts:
            side = (b[1] - a[1]) * (pts[:, 0] - a[0]) - (b[0] - a[0]) * (pts[:, 1] - a[1])
            if (a != b).any() and (side >= 0).all():
                inside = {(y, x) for y, x in inside if (b[1] - a[1]) * (2 * y - a[0]) - (b[0] - a[0]) * (2 * x - a[1]) >= 0}
    return inside


def _segment(rgb, hole, dil, small):
    h, w = len(rgb[0]), len(rgb[0][0])
    fg = _two_means(_saturation(rgb))
    cells = {(p // w, p % w) for p in range(h * w) if fg[p]}
    background = {(y, x) for y in range(h) for x in range(w)} - cells
    for comp in _components(background, h, w):
        if len(comp) < hole:
            cells |= set(comp)
    lo, hi = -(dil // 2), dil - 1 - dil // 2
    if dil > 1:
        cells = {(y + dy, x + dx) for y, x in cells for dy in range(lo, hi + 1) for dx in range(lo, hi + 1)
                 if 0 <= y + dy < h and 0 <= x + dx < w}
    cells = {c for comp in _components(cells, h, w) if len(comp) >= small for c in comp}
    return _hull_cells(cells, h, w) if cells else cells


@pytest.mark.parametrize("settings", [(3, 2, 4), (6, 3, 10), (2, 1, 30)])
def test_segmentation_matches_a_per_pixel_reference(spark, image_folder, settings):
    from bagspark.operators import images as IM
    from bagspark.plans.imaging import _pixels
    folder, usable = image_folder
    got = _collect(IM.segment_images(_pixels(spark, folder), settings=settings))
    assert set(got) == set(usable)
    for i, r in got.items():
        rgb = _rgb(usable[i])
        h, w = usable[i][3], usable[i][4]
        cells = _segment(rgb, *settings)
        assert r["area"] == len(cells), i
        want = [rgb[c][p // w][p % w] if (p // w, p % w) in cells else BACKGROUND[c]
                for c in range(3) for p in range(h * w)]
        assert r["pixels"] == [float(v) for v in want], i


def test_segment_images_job_uses_fixed_settings(spark, image_folder):
    folder, usable = image_folder
    got = _collect(IMG.segment_images(spark, folder))
    assert set(got) == set(usable)
    for i, r in got.items():
        assert r["area"] == len(_segment(_rgb(usable[i]), *IMG.THUMBNAIL_SEGMENT))


def test_thumbnail_settings_fill_holes_and_dilate(spark):
    from bagspark.operators import segmentation as SG
    # A made-up 16-pixel cell: a stained square with a pale hole of one pixel.
    rgb = np.full((3, 16, 16), 230, np.uint8)
    rgb[1:, 4:10, 4:10] = 60
    rgb[1:, 6, 6] = 230
    hole, dilation, small = IMG.THUMBNAIL_SEGMENT
    mask = SG.two_means_mask(SG.saturation(rgb))
    filled = SG.fill_small_holes(mask, hole)
    assert mask.sum() == 35 and filled.sum() == 36 and SG.dilate(filled, dilation).sum() == 49
    assert SG.segment(rgb, hole, dilation, small).sum() == 49


def test_embed_instances_colour_grid(spark, image_folder):
    folder, usable = image_folder
    for i, r in _collect(IMG.embed_instances(spark, folder)).items():
        rgb = np.array(_rgb(usable[i])) / 255
        assert len(r["embedding"]) == 64
        top_left = rgb[:, :-(-rgb.shape[1] // 4), :-(-rgb.shape[2] // 4)]
        assert _close_lists(r["embedding"][:4], [*top_left.mean(axis=(1, 2)), top_left.mean(axis=0).std()], tol=1e-5)


def test_embed_instances_colour_statistics(spark, image_folder):
    from bagspark.operators.encoders import colour_statistics_encoder
    folder, usable = image_folder
    got = _collect(IMG.embed_instances(spark, folder, colour_statistics_encoder))
    assert set(got) == set(usable)
    for i, r in got.items():
        rgb = _rgb(usable[i])
        want = []
        chans = [[v for line in rgb[c] for v in line] for c in range(3)]
        n = len(chans[0])
        want += [sum(ch) / n / 255.0 for ch in chans]
        want += [math.sqrt(sum((v - sum(ch) / n) ** 2 for v in ch) / n) / 255.0 for ch in chans]
        for ch in chans:
            want += [sum(1 for v in ch if b * 32 <= v < (b + 1) * 32) / n for b in range(8)]
        assert _close_lists(r["embedding"], want, tol=1e-5)
        assert r["bag_id"] == usable[i][1].split("/")[-2]


def test_preprocessing_quarantines_what_it_leaves_out(spark, image_folder, tmp_path):
    folder, usable = image_folder
    patients = [("P1", 0, "F", "1/2/1950", 5.0, "trainset")]                   # made-up annotation of one bag
    spark.createDataFrame(patients, "id string, label int, gender string, dob string, lymph_count double, cohort string") \
        .write.mode("overwrite").parquet(f"{folder}/patients.parquet")
    out = str(tmp_path / "out")
    kept = _collect(IMG.preprocess_images(spark, folder, size=4, out_root=out))
    rejected = {r["image_id"]: r["reason"] for r in spark.read.parquet(f"{out}/quarantine/*/v*").collect()}
    assert set(kept) == {i for i, r in usable.items() if r[1].split("/")[-2] == "P1" and min(r[3], r[4]) >= 4}
    assert set(usable) <= set(kept) | set(rejected) and not set(kept) & set(rejected)
    assert {rejected[i] for i in usable if i in rejected} <= {"no clean annotation", "smaller than the crop"}


def test_wide_images_are_read_and_written_in_small_batches(spark, sf001, tmp_path):
    images = spark.createDataFrame([(i, 1024, 1024) for i in range(100)], "image_id long, height int, width int").coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with pixel_batches(images):
        sizes = images.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long").collect()
        assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) == 16
    assert max(r.n for r in sizes) == 16 and spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
    IMG.preprocess_segmented_images(spark, sf001, size=224, out_root=str(tmp_path)).count()
    groups = [pq.ParquetFile(f).metadata for f in tmp_path.glob("instances/*/*/*.parquet")]
    assert groups and max(g.row_group(i).num_rows for g in groups for i in range(g.num_row_groups)) <= 27


def test_augmentation_follows_its_draws(spark):
    from bagspark.operators import images as IM
    rows = [(i, "P1", [float(12 * i + k) for k in range(12)]) for i in range(64)]
    images = spark.createDataFrame(rows, "image_id bigint, bag_id string, pixels array<float>")
    got = _collect(IM.augment(images, 42, 0))
    assert len({(r["hflip"], r["vflip"], r["angle"]) for r in got.values()}) == 16
    for i, r in got.items():
        x = np.array(rows[i][2]).reshape(3, 2, 2)
        x = x[:, :, ::-1] if r["hflip"] else x
        x = x[:, ::-1] if r["vflip"] else x
        for _ in range(r["angle"] // 90):
            x = np.stack([x[:, :, 1], x[:, :, 0]], axis=1)                       # the last column becomes the first row
        assert r["pixels"] == x.ravel().tolist()
    draws = {i: (r["hflip"], r["vflip"], r["angle"]) for i, r in got.items()}
    again = _collect(IM.augment(images.repartition(7), 42, 0))
    later = _collect(IM.augment(images, 42, 1))
    assert {i: (r["hflip"], r["vflip"], r["angle"]) for i, r in again.items()} == draws
    assert {i: (r["hflip"], r["vflip"], r["angle"]) for i, r in later.items()} != draws


def test_large_outputs_are_split_into_several_batches(spark, image_folder, monkeypatch):
    from bagspark.operators import images as IM
    folder, usable = image_folder
    monkeypatch.setattr(IM, "OUTPUT_BATCH_BYTES", 1000)         # a few images per output batch
    got = _collect(IMG.to_channels_first(spark, folder))
    assert set(got) == set(usable)
    for i, row in usable.items():
        assert got[i]["pixels"] == [float(v) for v in _flat(_rgb(row))]


def _proto_varint(n):
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _proto_field(number, payload):
    """A protobuf field: an int becomes a varint, bytes or str a length-delimited value."""
    if isinstance(payload, int):
        return _proto_varint(number << 3) + _proto_varint(payload)
    data = payload.encode() if isinstance(payload, str) else payload
    return _proto_varint((number << 3) | 2) + _proto_varint(len(data)) + data


def _mean_pool_model():
    """A tiny ONNX network made up for the test: global average pooling, then flatten -> per-channel means."""
    def value_info(name):
        tensor = _proto_field(1, 1)                               # element type float
        return _proto_field(1, name) + _proto_field(2, _proto_field(1, tensor))
    pool = _proto_field(1, "x") + _proto_field(2, "p") + _proto_field(4, "GlobalAveragePool")
    flat = _proto_field(1, "p") + _proto_field(2, "y") + _proto_field(4, "Flatten")
    graph = (_proto_field(1, pool) + _proto_field(1, flat) + _proto_field(2, "means")
             + _proto_field(11, value_info("x")) + _proto_field(12, value_info("y")))
    opset = _proto_field(1, "") + _proto_field(2, 13)
    return _proto_field(1, 8) + _proto_field(7, graph) + _proto_field(8, opset)


def test_onnx_encoder_runs_a_saved_network_per_image(spark, image_folder, tmp_path):
    from bagspark.operators.encoders import onnx_encoder
    folder, usable = image_folder
    path = tmp_path / "means.onnx"
    path.write_bytes(_mean_pool_model())
    got = _collect(IMG.embed_instances(spark, folder, make_encoder=onnx_encoder(str(path), MEAN, STD)))
    assert set(got) == set(usable)
    for i, r in got.items():
        rgb = _rgb(usable[i])
        want = [sum((v - MEAN[c]) / STD[c] for line in rgb[c] for v in line) / (len(rgb[c]) * len(rgb[c][0]))
                for c in range(3)]
        assert _close_lists(r["embedding"], want, tol=1e-3)
