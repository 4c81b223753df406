"""Jobs from the image file table to pixel tables, masks, embeddings and training inputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.functions.annotations import DEFAULT_AS_OF
from bagspark.operators import encoders as EN
from bagspark.operators import images as IM
from bagspark.operators import splits as SP
from bagspark.session import work_path
from bagspark.sources import annotations as A
from bagspark.sources import images as I
from bagspark.sources.sinks import materialize, write_snapshot
from bagspark.sources.tables import PIXEL_BATCH_BYTES, broadcast_if_small, pixel_batches, read_table, table_path


# Settings for 16-pixel thumbnails; images of 224 pixels take ``FULL_CROP`` and ``SEGMENT_224``.
THUMBNAIL_CROP = 8
THUMBNAIL_SEGMENT = (4, 2, 6)
FULL_CROP = 112


def _pixels(spark: SparkSession, base: str) -> DataFrame:
    """Usable images, in the partitions in which they are read."""
    return I.pixel_images(read_table(spark, base, "image_files"))


def _training_pixels(spark: SparkSession, base: str) -> DataFrame:
    return _pixels(spark, base).filter(F.col("path").startswith("/data/trainset/"))


def to_channels_first(spark: SparkSession, base: str) -> DataFrame:
    """Channel-first RGB floats of every usable colour image."""
    return IM.to_channels_first(_pixels(spark, base))


def normalize_images(spark: SparkSession, base: str, rescale: bool = False) -> DataFrame:
    """Per-channel normalized pixels, on byte values unless ``rescale``."""
    return IM.normalize_images(_pixels(spark, base), rescale=rescale)


def center_crop(spark: SparkSession, base: str, size: int = THUMBNAIL_CROP) -> DataFrame:
    """Central square of ``size`` pixels of each image; smaller images are left out."""
    return IM.center_crop(_pixels(spark, base), size)


def random_flips(spark: SparkSession, base: str, seed: int = 42, epoch: int = 0) -> DataFrame:
    """Training images with their per-epoch random flips applied."""
    return IM.random_flips(_training_pixels(spark, base), seed, epoch)


def random_rotation(spark: SparkSession, base: str, seed: int = 42, epoch: int = 0) -> DataFrame:
    """Training images turned by a random multiple of 90 degrees per epoch."""
    return IM.random_rotation(_training_pixels(spark, base), seed, epoch)


def foreground_masks(spark: SparkSession, base: str) -> DataFrame:
    """Saturation-based foreground mask of every image."""
    return IM.foreground_masks(_pixels(spark, base))


def replace_background(spark: SparkSession, base: str) -> DataFrame:
    """Pixels outside each foreground mask painted the background colour."""
    return IM.replace_background(_pixels(spark, base))


def segment_images(spark: SparkSession, base: str, settings: tuple[int, int, int] = THUMBNAIL_SEGMENT) -> DataFrame:
    """Main-cell segmentation with repainted background and the kept area."""
    return IM.segment_images(_pixels(spark, base), settings)


def input_fingerprint(spark: SparkSession, paths: list[str], settings: str) -> str:
    """Hash of input file sizes and modification times plus the job settings."""
    sc = spark.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    parts = [settings]
    for p in paths:
        jp = sc._jvm.org.apache.hadoop.fs.Path(p)
        fs = jp.getFileSystem(conf)
        files = fs.listFiles(jp, True)
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def _preprocessed(spark: SparkSession, base: str, images: str, size: int, as_of: str, out_root: str,
                  segmentation: tuple[int, int, int] | None = None) -> DataFrame:
    """The labelled pixel table of ``images`` under ``out_root``, built only if its inputs or settings are new.

    Pixels are read once, in place: rejected images pass the same stage
    without their data, and the quarantine is cut from the written table.
    """
    bags = A.clean_bags(read_table(spark, base, "patients"), as_of).select(
        "bag_id", "cohort", "label", F.array(F.col("gender_f").cast("double"), "count_scaled", "age_scaled")
        .alias("attributes"))
    settings = f"size={size};as_of={as_of};normalize=imagenet;rescale=false;segmentation={segmentation}"
    fp = input_fingerprint(spark, [table_path(base, images), table_path(base, "patients")], settings)
    candidates = I.image_candidates(read_table(spark, base, images)).withColumn("reason", I.rejection_reason())
    joined = candidates.drop("cohort").join(broadcast_if_small(bags), "bag_id", "left")
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.col("attributes").isNull(), F.lit("no clean annotation"))
              .when(F.least("height", "width") < size, F.lit("smaller than the crop")))
    marked = joined.withColumn("reason", reason).withColumn("data", F.when(F.col("reason").isNull(), F.col("data")))
    table = IM.preprocess(marked, size, segmentation=segmentation,
                          extra=[("bag_id", "string"), ("cohort", "string"), ("label", "int"),
                                 ("attributes", "array<double>"), ("reason", "string")])
    with pixel_batches(candidates):
        result, reused = materialize(table, f"{out_root}/instances", fp, max(16, PIXEL_BATCH_BYTES // (12 * size * size)))
    if not reused:
        write_snapshot(result.filter(F.col("reason").isNotNull()).select("image_id", "reason"),
                       f"{out_root}/quarantine/{fp}")
    return result.filter(F.col("reason").isNull()).drop("reason")


def preprocess_images(spark: SparkSession, base: str, size: int = THUMBNAIL_CROP, as_of: str = DEFAULT_AS_OF,
                      out_root: str | None = None) -> DataFrame:
    """Crop, convert, normalize and label every usable image once, as a reusable table.

    The table is keyed by a fingerprint of the inputs and settings: a
    complete earlier output with the same fingerprint is reused, anything
    else is rebuilt from scratch.  Unusable images and images without a clean
    bag are written to a quarantine.
    """
    return _preprocessed(spark, base, "image_files", size, as_of, out_root or work_path(spark, "preprocess_images"))


def preprocess_segmented_images(spark: SparkSession, base: str, size: int = FULL_CROP,
                                settings: tuple[int, int, int] = IM.SEGMENT_224, as_of: str = DEFAULT_AS_OF,
                                out_root: str | None = None) -> DataFrame:
    """``preprocess_images`` for full-size images, with the main cell cut out before the crop."""
    return _preprocessed(spark, base, "smear_images", size, as_of,
                         out_root or work_path(spark, "preprocess_segmented_images"), settings)


def augment_training_images(spark: SparkSession, base: str, seed: int = 42, epoch: int = 0,
                            out_root: str | None = None) -> DataFrame:
    """The preprocessed images of training bags, flipped and turned at random for ``epoch``.

    Bags held out for validation (the stratified fifth of ``stratified_split``)
    and test bags are left out.  ``out_root`` is that of ``preprocess_images``,
    whose table is reused by every epoch.
    """
    images = preprocess_images(spark, base, out_root=out_root)
    bags = A.training_bags(A.clean_bags(read_table(spark, base, "patients"))).select("bag_id", "label")
    train = SP.stratified_split(bags, 0.2, 42).filter(F.col("split") == "train").select("bag_id")
    kept = images.join(broadcast_if_small(train), "bag_id", "left_semi")
    return IM.augment(kept.select("image_id", "bag_id", "label", "attributes", "pixels"), seed, epoch)


def embed_instances(spark: SparkSession, base: str, make_encoder=EN.colour_grid_encoder,
                    batch_size: int = 64, out_root: str | None = None) -> DataFrame:
    """Encode every usable colour image with ``make_encoder`` and write one embedding per image.

    The default encoder is the training-free colour-grid encoder; pass
    the factory of a trained network to produce its embeddings instead.
    """
    out_root = out_root or work_path(spark, "embed_instances")
    images = _pixels(spark, base).select("image_id", "bag_id", "height", "width", "data")
    path = write_snapshot(EN.embed_images(images, make_encoder, batch_size), f"{out_root}/embeddings")
    return spark.read.parquet(path)
