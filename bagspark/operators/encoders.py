"""Applying an image encoder to an image table, one Arrow batch at a time.

An encoder is supplied as a factory ``make_encoder() -> encode``, where
``encode`` takes a list of channel-first RGB float arrays (3, h, w) with
values 0..255 and returns an (n, d) array of embeddings.  The factory runs
once per Python worker (its result is cached there across tasks), so a
large model is loaded once per worker, not once per batch or row.  Images
are encoded in the task that decodes them; pixels are never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bagspark.operators.images import channels_first

Encoder = Callable[[list[np.ndarray]], np.ndarray]

_LOADED: dict[str, Encoder] = {}

HISTOGRAM_BINS = 8


def colour_statistics_encoder() -> Encoder:
    """A training-free encoder: per-channel mean, deviation and an 8-bin histogram (30 values)."""
    edges = np.linspace(0.0, 256.0, HISTOGRAM_BINS + 1)

    def encode(images: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(images), 3 * (2 + HISTOGRAM_BINS)), dtype=np.float32)
        for i, rgb in enumerate(images):
            flat = rgb.reshape(3, -1)
            if flat.shape[1] == 0:
                continue
            hist = np.stack([np.histogram(ch, bins=edges)[0] for ch in flat]) / flat.shape[1]
            out[i] = np.concatenate([flat.mean(1) / 255.0, flat.std(1) / 255.0, hist.ravel()])
        return out
    return encode


GRID = 4


def colour_grid_encoder() -> Encoder:
    """A training-free encoder of 64 values: red, green and blue means and grey deviation in 4 x 4 cells."""
    def encode(images: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(images), GRID, GRID, 4), dtype=np.float32)
        for i, rgb in enumerate(images):
            for y, rows in enumerate(np.array_split(rgb / 255.0, GRID, axis=1)):
                for x, cell in enumerate(np.array_split(rows, GRID, axis=2)):
                    if cell.size:
                        out[i, y, x] = [*cell.mean(axis=(1, 2)), cell.mean(axis=0).std()]
        return out.reshape(len(images), -1)
    return encode


def onnx_encoder(model_path: str, mean: tuple[float, float, float] | None = None,
                 std: tuple[float, float, float] | None = None, rescale: bool = False) -> Callable[[], Encoder]:
    """Factory of an encoder that runs a network saved in ONNX format with ONNX Runtime.

    ``model_path`` must be readable by every worker: a file on shared
    storage, or a file shipped with ``SparkContext.addFile`` (then its base
    name is looked up with ``SparkFiles``).  The session loads once per
    Python worker.  Images are passed as float32 (n, 3, h, w) channel-first
    RGB, normalized per channel when ``mean`` and ``std`` are given (divided
    by 255 first when ``rescale``); images of one shape run as one batch.
    The first output, flattened per image, is the embedding.
    """
    if (mean is None) != (std is None):
        raise ValueError("give both mean and std, or neither")

    def make() -> Encoder:
        import os

        import onnxruntime as ort
        from pyspark import SparkFiles

        from bagspark.operators.images import normalize
        path = model_path if os.path.exists(model_path) else SparkFiles.get(os.path.basename(model_path))
        session = ort.InferenceSession(path, providers=["CPUExecutionProvider"])
        name = session.get_inputs()[0].name

        def encode(images: list[np.ndarray]) -> np.ndarray:
            ready = [normalize(x, mean, std, rescale) if mean is not None
                     else (x / 255.0 if rescale else x).astype(np.float32) for x in images]
            groups: dict[tuple, list[int]] = {}
            for i, x in enumerate(ready):
                groups.setdefault(x.shape, []).append(i)
            out: list[np.ndarray | None] = [None] * len(ready)
            for idx in groups.values():
                y = session.run(None, {name: np.stack([ready[i] for i in idx]).astype(np.float32)})[0]
                for j, i in enumerate(idx):
                    out[i] = np.asarray(y[j], dtype=np.float32).ravel()
            return np.stack(out) if out else np.zeros((0, 0), dtype=np.float32)
        return encode

    return make


def _encoder(key: str, make_encoder: Callable[[], Encoder]) -> Encoder:
    """The encoder of one job, made once per worker; only the latest job's is kept."""
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = make_encoder()
    return _LOADED[key]


def embed_images(images: DataFrame, make_encoder: Callable[[], Encoder] = colour_statistics_encoder,
                 batch_size: int = 64) -> DataFrame:
    """image_id, bag_id, embedding (array<float>) for rows with image_id, bag_id, height, width, data."""

    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(key, make_encoder)
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                part = batch.slice(start, batch_size)
                ids = part.column("image_id")
                bags = part.column("bag_id")
                heights = part.column("height").to_pylist()
                widths = part.column("width").to_pylist()
                data = part.column("data")
                rgbs = [channels_first(np.frombuffer(data[i].as_buffer(), dtype=np.uint8), heights[i], widths[i])
                        for i in range(part.num_rows)]
                emb = np.asarray(encode(rgbs), dtype=np.float32).reshape(part.num_rows, -1)
                offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * emb.shape[1])
                vectors = pa.ListArray.from_arrays(offsets, pa.array(emb.ravel(), pa.float32()))
                yield pa.RecordBatch.from_arrays([ids, bags, vectors], names=["image_id", "bag_id", "embedding"])

    return images.select("image_id", "bag_id", "height", "width", "data").mapInArrow(
        run, "image_id bigint, bag_id string, embedding array<float>")
