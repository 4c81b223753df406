"""Image-table jobs: one shuffle-free Arrow stage from an image table to another.

Pixels stay in the task that decoded them: every job selects only the id,
size and byte columns, runs NumPy per image inside ``mapInArrow`` batches,
and never shuffles pixel data.  Random augmentations draw their choices in
SQL from a seeded hash of (seed, epoch, image id), so they are reproducible
and independent of partitioning; the Arrow stage only applies them.

Input rows: ``image_id``, ``height``, ``width`` and ``data`` holding
height * width * 3 bytes in row-major order with channels B, G, R.  Output
pixels are channel-first RGB floats: element c*h*w + y*w + x.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.functions.hashing import hash_bit, seeded_hash
from bagspark.operators import segmentation as SG

# Per-channel (red, green, blue) means and deviations of the encoder's
# training images; the models expect pixels normalized with them.
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)
# Colour painted outside the foreground mask (red, green, blue).
BACKGROUND_RGB = (255, 229, 202)

# Output rows are handed back to Spark in Arrow batches of about this size:
# float pixels are four times their bytes, so one input batch can make several.
OUTPUT_BATCH_BYTES = 32 * 1024 * 1024

# Segmentation settings for 224-pixel images: hole area, dilation size and
# smallest kept object, in pixels.
SEGMENT_224 = (50, 10, 500)


def channels_first(raw: np.ndarray, h: int, w: int) -> np.ndarray:
    """(3, h, w) float32 RGB from row-major BGR bytes."""
    return raw.reshape(h, w, 3)[:, :, ::-1].transpose(2, 0, 1).astype(np.float32)


def _binary_values(arr: pa.Array) -> list[np.ndarray | None]:
    out = []
    for i in range(len(arr)):
        v = arr[i].as_buffer()
        out.append(np.frombuffer(v, dtype=np.uint8) if v is not None else None)
    return out


def _list_array(chunks: Sequence[np.ndarray], dtype) -> pa.Array:
    lengths = np.array([len(c) for c in chunks], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    flat = np.concatenate(chunks).astype(dtype) if len(chunks) else np.zeros(0, dtype)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(),
                "double": pa.float64(), "float": pa.float32(), "array<float>": pa.list_(pa.float32()),
                "array<double>": pa.list_(pa.float64()), "array<boolean>": pa.list_(pa.bool_())}


def _image_stage(df: DataFrame, per_image: Callable[[np.ndarray, dict], dict | None], schema: str,
                 extra: Sequence[str] = ()) -> DataFrame:
    """Run ``per_image(rgb, row)`` for every image; it returns output fields or None to skip.

    A row without data keeps its other columns and gets null results.
    """
    fields = [f.strip().split(" ")[0] for f in schema.split(",")]
    types = [_ARROW_TYPES[f.strip().split(" ", 1)[1].strip()] for f in schema.split(",")]

    def flush(out: dict[str, list]) -> pa.RecordBatch:
        arrays = []
        for f, t in zip(fields, types):
            vals = out[f]
            if pa.types.is_list(t) and all(isinstance(v, np.ndarray) for v in vals):
                item = t.value_type.to_pandas_dtype()
                arrays.append(_list_array([np.asarray(v, dtype=item) for v in vals], item).cast(t))
            else:
                arrays.append(pa.array(vals, type=t))
        return pa.RecordBatch.from_arrays(arrays, names=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {name: batch.column(name) for name in batch.schema.names}
            raws = _binary_values(cols["data"])
            heights = cols["height"].to_pylist()
            widths = cols["width"].to_pylist()
            others = {k: cols[k].to_pylist() for k in cols if k not in ("data", "height", "width")}
            out: dict[str, list] = {f: [] for f in fields}
            held = 0
            for i, raw in enumerate(raws):
                row = {k: v[i] for k, v in others.items()}
                row["height"], row["width"] = heights[i], widths[i]
                res = {} if raw is None else per_image(channels_first(raw, heights[i], widths[i]), row)
                if res is None:
                    continue
                for f in fields:
                    out[f].append(res[f] if f in res else row.get(f))
                held += sum(v.nbytes for v in res.values() if isinstance(v, np.ndarray))
                if held >= OUTPUT_BATCH_BYTES:
                    yield flush(out)
                    out, held = {f: [] for f in fields}, 0
            if out[fields[0]]:
                yield flush(out)

    return df.select("image_id", "height", "width", "data", *extra).mapInArrow(run, schema)


def to_channels_first(images: DataFrame) -> DataFrame:
    """Channel-first RGB float pixels (0..255, not rescaled)."""
    return _image_stage(images, lambda rgb, row: {"pixels": rgb.ravel()},
                        "image_id bigint, height int, width int, pixels array<float>")


def normalize(rgb: np.ndarray, mean=IMAGENET_MEAN, std=IMAGENET_STD, rescale: bool = False) -> np.ndarray:
    x = rgb.astype(np.float64) / 255.0 if rescale else rgb.astype(np.float64)
    m = np.asarray(mean, dtype=np.float64).reshape(3, 1, 1)
    s = np.asarray(std, dtype=np.float64).reshape(3, 1, 1)
    return ((x - m) / s).astype(np.float32)


def normalize_images(images: DataFrame, mean=IMAGENET_MEAN, std=IMAGENET_STD, rescale: bool = False) -> DataFrame:
    """(x - mean_c) / std_c per channel; x is divided by 255 first only when ``rescale``."""
    return _image_stage(images, lambda rgb, row: {"pixels": normalize(rgb, mean, std, rescale).ravel()},
                        "image_id bigint, height int, width int, pixels array<float>")


def crop_offsets(h: int, w: int, size: int) -> tuple[int, int]:
    """Top and left offsets of the central square, halves rounding to even."""
    return int(round((h - size) / 2)), int(round((w - size) / 2))


def crop(rgb: np.ndarray, size: int) -> np.ndarray | None:
    _, h, w = rgb.shape
    if h < size or w < size:
        return None
    top, left = crop_offsets(h, w, size)
    return rgb[:, top:top + size, left:left + size]


def center_crop(images: DataFrame, size: int) -> DataFrame:
    """Central size x size square of each channel; smaller images are left out."""
    def per_image(rgb, row):
        c = crop(rgb, size)
        return None if c is None else {"size": size, "pixels": np.ascontiguousarray(c).ravel()}
    return _image_stage(images, per_image, "image_id bigint, size int, pixels array<float>")


def random_flips(images: DataFrame, seed: int, epoch: int) -> DataFrame:
    """Independent horizontal and vertical flips, each with probability 1/2 per image and epoch."""
    h = seeded_hash(seed, f"flips:{epoch}", "image_id")
    flagged = images.withColumn("hflip", hash_bit(h, 0)).withColumn("vflip", hash_bit(h, 1)) \
        .withColumn("epoch", F.lit(epoch).cast("int"))

    def per_image(rgb, row):
        x = rgb
        if row["hflip"]:
            x = x[:, :, ::-1]
        if row["vflip"]:
            x = x[:, ::-1, :]
        return {"pixels": np.ascontiguousarray(x).ravel()}
    return _image_stage(flagged, per_image,
                        "image_id bigint, epoch int, hflip boolean, vflip boolean, pixels array<float>",
                        extra=("epoch", "hflip", "vflip"))


def random_rotation(images: DataFrame, seed: int, epoch: int) -> DataFrame:
    """Counter-clockwise rotation by 0, 90, 180 or 270 degrees, equally likely per image and epoch."""
    h = seeded_hash(seed, f"rotation:{epoch}", "image_id")
    angled = (images.withColumn("angle", (F.shiftright(h, 2).bitwiseAND(F.lit(3)) * 90).cast("int"))
              .withColumn("epoch", F.lit(epoch).cast("int")))

    def per_image(rgb, row):
        x = np.rot90(rgb, k=row["angle"] // 90, axes=(1, 2))
        return {"height": x.shape[1], "width": x.shape[2], "pixels": np.ascontiguousarray(x).ravel()}
    return _image_stage(angled, per_image,
                        "image_id bigint, epoch int, angle int, height int, width int, pixels array<float>",
                        extra=("epoch", "angle"))


def foreground_masks(images: DataFrame) -> DataFrame:
    """Two-cluster saturation threshold per image: row-major mask and its area."""
    def per_image(rgb, row):
        m = SG.two_means_mask(SG.saturation(rgb))
        return {"mask": m.ravel().astype(np.bool_), "area": int(m.sum())}
    return _image_stage(images, per_image, "image_id bigint, mask array<boolean>, area int")


def paint_background(rgb: np.ndarray, mask: np.ndarray, colour=BACKGROUND_RGB) -> np.ndarray:
    out = rgb.copy()
    for c in range(3):
        out[c][~mask] = colour[c]
    return out


def replace_background(images: DataFrame, colour=BACKGROUND_RGB) -> DataFrame:
    """Channel-first RGB with every pixel outside the foreground mask painted ``colour``."""
    def per_image(rgb, row):
        m = SG.two_means_mask(SG.saturation(rgb))
        return {"pixels": paint_background(rgb, m, colour).ravel()}
    return _image_stage(images, per_image, "image_id bigint, pixels array<float>")


def segment_images(images: DataFrame, settings: tuple[int, int, int] = SEGMENT_224,
                   colour=BACKGROUND_RGB) -> DataFrame:
    """Main-cell segmentation and repainted background, with the kept mask area.

    ``settings`` are the largest hole to fill, the dilation and the smallest
    object to keep, in pixels; the defaults suit images of 224 pixels.  An area
    of 0 marks a failed segmentation so callers can filter it.
    """
    def per_image(rgb, row):
        m = SG.segment(rgb, *settings)
        return {"area": int(m.sum()), "pixels": paint_background(rgb, m, colour).ravel()}
    return _image_stage(images, per_image, "image_id bigint, area int, pixels array<float>")


def preprocess(images: DataFrame, size: int, mean=IMAGENET_MEAN, std=IMAGENET_STD, rescale: bool = False,
               segmentation: tuple[int, int, int] | None = None, colour=BACKGROUND_RGB,
               extra: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Central ``size`` x ``size`` square of each image, normalized; smaller images are left out.

    With ``segmentation`` settings the whole image is segmented first and its
    background painted ``colour``; ``mask_area`` counts the pixels kept.
    Cropping before normalizing gives the same values for a quarter of the work.
    """
    def per_image(rgb, row):
        out = {}
        if segmentation:
            mask = SG.segment(rgb, *segmentation)
            rgb, out = paint_background(rgb, mask, colour), {"mask_area": int(mask.sum())}
        c = crop(rgb, size)
        return None if c is None else out | {"pixels": normalize(c, mean, std, rescale).ravel()}
    cols = ", ".join(["image_id bigint", *[f"{e} {t}" for e, t in extra], *(["mask_area int"] if segmentation else []),
                      "pixels array<float>"])
    return _image_stage(images, per_image, cols, extra=[e for e, _ in extra])


def augment(images: DataFrame, seed: int, epoch: int) -> DataFrame:
    """Square channel-first ``pixels`` flipped at random, then turned counter-clockwise by a random right angle.

    Each image draws ``hflip``, ``vflip`` and ``angle`` independently, afresh
    for every epoch.  All images of one call have the same size.
    """
    h = seeded_hash(seed, f"augment:{epoch}", "image_id")
    drawn = images.select(
        *[c for c in images.columns if c != "pixels"], F.lit(epoch).cast("int").alias("epoch"),
        hash_bit(h, 0).alias("hflip"), hash_bit(h, 1).alias("vflip"),
        (F.shiftright(h, 2).bitwiseAND(F.lit(3)) * 90).cast("int").alias("angle"), "pixels")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column("pixels").flatten().to_numpy(zero_copy_only=False)
            side = round((len(flat) / batch.num_rows / 3) ** 0.5)
            x = flat.reshape(-1, 3, side, side).copy()
            hflip, vflip, angle = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("hflip", "vflip", "angle"))
            x[hflip] = x[hflip][:, :, :, ::-1]
            x[vflip] = x[vflip][:, :, ::-1]
            for turns in (1, 2, 3):
                x[angle == 90 * turns] = np.rot90(x[angle == 90 * turns], turns, axes=(2, 3))
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * (3 * side * side))
            pixels = pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pixels], names=batch.schema.names)
    return drawn.mapInArrow(run, drawn.schema)
