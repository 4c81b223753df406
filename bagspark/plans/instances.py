"""Jobs over bags and their instances: listings, joins, splits, pooling and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.functions.annotations import DEFAULT_AS_OF
from bagspark.functions.arrays import fuse
from bagspark.functions.paths import bag_from_path, is_candidate_image, is_colour_image
from bagspark.operators import bags as B
from bagspark.operators import cohorts as C
from bagspark.operators import features as FT
from bagspark.operators import splits as SP
from bagspark.plans.bag_features import feature_table
from bagspark.session import work_path
from bagspark.sources import annotations as A
from bagspark.sources import images as I
from bagspark.sources.sinks import write_snapshot
from bagspark.sources.tables import read_table


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "image_files")


def _patients(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "patients")


def _bags(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return A.clean_bags(_patients(spark, base), as_of)


def _embeddings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "instance_embeddings")


def catalog_image_files(spark: SparkSession, base: str) -> DataFrame:
    """Candidate image files per bag folder, without decoding them."""
    return I.catalog_image_files(_files(spark, base))


def ingest_images(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean instance table of colour images and quarantine the rest."""
    return I.ingest_images(_files(spark, base), work_path(spark, "ingest_images"))


def attach_annotations(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each colour image with its bag's label and attributes; orphan images go to a side table."""
    images = I.usable_images(_files(spark, base)).select("image_id", "bag_id")
    bags = _bags(spark, base, as_of).select("bag_id", "cohort", "label", "gender_f", "count_scaled", "age_scaled")
    out = work_path(spark, "attach_annotations")
    write_snapshot(images.join(bags, "bag_id", "left_anti"), f"{out}/orphans")
    return images.join(bags, "bag_id").select("image_id", "bag_id", "cohort", "label", "gender_f",
                                              "count_scaled", "age_scaled")


def bag_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Annotation rows against image folders per bag id, and which side is missing."""
    files = _files(spark, base).select("path", "height", "n_channels").withColumn("bag_id", bag_from_path("path"))
    usable = is_candidate_image("path") & is_colour_image()
    return C.bag_coverage(_patients(spark, base), files, usable)


def labels_for_present_bags(spark: SparkSession, base: str) -> DataFrame:
    """Labels of training bags that have usable images, joined on the bag id."""
    train = _patients(spark, base).filter(F.col("cohort") == "trainset")
    agree = (train.groupBy("id").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
             .filter(F.col("lo") == F.col("hi")).select(F.col("id").alias("bag_id"), F.col("lo").alias("label")))
    present = C.images_per_bag(I.usable_images(_files(spark, base)))
    return agree.join(present, "bag_id").select("bag_id", "label", "n_images")


def cohort_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Clean bags, bags with images and usable images per cohort and label."""
    return C.cohort_sizes(_bags(spark, base), I.usable_images(_files(spark, base)))


def category_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of each gender flag value within each cohort and label."""
    return C.category_share(_bags(spark, base), "gender_f").select("cohort", "label", "gender_f", "n_bags", "share")


def density_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Density of lymphocyte count and age per cohort on 19 bins over the training range."""
    return C.density_histogram(_bags(spark, base), ["lymph_count", "age"])


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot figures of every bag feature per label over labelled training bags."""
    table, k, _ = feature_table(spark, base)
    train = table.filter((F.col("cohort") == "trainset") & F.col("label").isin(0, 1))
    return C.box_stats(FT.unpivot(train, ["label"], FT.model_features(k)))


def _training(spark: SparkSession, base: str) -> DataFrame:
    return A.training_bags(_bags(spark, base)).select("bag_id", "label")


def stratified_split(spark: SparkSession, base: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Label-stratified bag-level holdout of a fifth of the training bags."""
    return SP.stratified_split(_training(spark, base), test_size, seed)


def stratified_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Label-stratified folds of the training bags."""
    return SP.stratified_folds(_training(spark, base), k, seed)


def apply_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Every usable image routed to its bag's split."""
    split = SP.stratified_split(_training(spark, base), 0.2, seed)
    images = I.usable_images(_files(spark, base)).select("image_id", "bag_id")
    return SP.apply_split(images, split).select("image_id", "bag_id", "split")


def assign_batches(spark: SparkSession, base: str, batch_size: int = 8, seed: int = 42, epoch: int = 0,
                   shuffle: bool = True) -> DataFrame:
    """Training bags cut into shuffled batches for one epoch."""
    bags = _bags(spark, base).filter(F.col("cohort") == "trainset").select("bag_id")
    return SP.assign_batches(bags, batch_size, seed, epoch, shuffle)


def cap_bags(spark: SparkSession, base: str, max_instances: int = 16, seed: int = 42, epoch: int = 0) -> DataFrame:
    """At most N instances per bag, drawn without replacement for one epoch."""
    emb = _embeddings(spark, base).select("image_id", "bag_id")
    return B.sample_instances(emb, max_instances, seed, epoch).select("image_id", "bag_id", "epoch")


def collect_bags(spark: SparkSession, base: str) -> DataFrame:
    """Each bag's embeddings nested in one row, sorted by image id, for export."""
    return B.collect_bags(_embeddings(spark, base))


def flatten_bags(spark: SparkSession, base: str, batch_size: int = 8) -> DataFrame:
    """Batch and in-batch position of every instance's bag, bags in id order."""
    emb = _embeddings(spark, base).select("image_id", "bag_id")
    return B.flatten_bags(emb, batch_size).select("image_id", "bag_id", "batch_id", "bag_index")


def mean_pool_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Element-wise mean embedding per bag."""
    return B.mean_pool(_embeddings(spark, base))


def fuse_instance_features(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each embedding followed by its bag's scaled attributes."""
    emb = _embeddings(spark, base).filter(F.col("embedding").isNotNull())
    bags = _bags(spark, base, as_of)
    return emb.join(bags, "bag_id").select(
        "image_id", "bag_id", "cohort", "label",
        fuse("embedding", "gender_f", "count_scaled", "age_scaled").alias("features"))


def order_bags(spark: SparkSession, base: str) -> DataFrame:
    """Bag ids in output order (string order), with their numeric part."""
    return B.order_bags(_patients(spark, base))


