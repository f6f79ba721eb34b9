"""Image file layout: archives, manifests and class folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.strings import base_name, file_path
from foldsmith.operators.encoding import CategoryCodes
from foldsmith.operators.images import is_valid_image
from foldsmith.operators.reshaping import union_with_source
from foldsmith.plans.images.preparation import IS_TRAIN, KEY, LABEL
from foldsmith.sources.archives import extract_archives
from foldsmith.sources.delimited import read_csv
from foldsmith.sources.files import with_file_content, byte_sum
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.schemas import SCHEMAS, drop_fields
from foldsmith.sources.tables import load_table

SPLITS = ("train", "val", "test")
MANIFEST_SCHEMA = drop_fields(SCHEMAS["dish_images"], "split", "pixels")
# Folder-based loaders require a class for every image, so unlabelled test images use this placeholder.
TEST_CLASS = "0"


def image_path() -> Column:
    """Return an image's path relative to the source directory: `<split>_set/<img_name>`."""
    return file_path(F.concat("split", F.lit("_set")), KEY)


def class_folder() -> Column:
    """Return an image's class folder name, or null for a non-test image with no label."""
    return F.when(F.col("split") == "test", TEST_CLASS).otherwise(
        F.col(LABEL).cast("string")
    )


def _checksums() -> tuple[Column, Column]:
    return F.octet_length("content").cast("long").alias("n_bytes"), byte_sum(
        "content"
    ).alias("byte_sum")


def extract_photo_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all zip archives in a directory and list every extracted file with its size and checksum.

    A rerun with the same `output_dir` skips existing files.
    """
    output = JobOutput(spark, "extract_photo_archives", output_dir)
    target_dir = output.path("photos")
    members_df = extract_archives(spark, data_dir, target_dir)
    counts = members_df.selectExpr(
        "count_if(extracted) AS extracted", "count_if(NOT extracted) AS skipped"
    )
    output.report("files", counts.first().asDict())
    files_df = with_file_content(members_df.select("file_path").distinct(), target_dir)
    return files_df.select(
        "file_path", base_name("file_path").alias(KEY), *_checksums()
    )


def check_photo_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the file that each row of `<split>_manifest.csv` names, and show which are missing or cut."""
    manifests = {
        split: read_csv(spark, f"{data_dir}/{split}_manifest.csv", MANIFEST_SCHEMA)
        for split in SPLITS
    }
    manifest_df = union_with_source(manifests, "split").withColumn(
        "file_path", image_path()
    )
    counts = manifest_df.groupBy("split").agg(
        F.count("*").alias("rows"), F.count_distinct(LABEL).alias("labels")
    )
    output = JobOutput(spark, "check_photo_manifests", output_dir)
    output.report("splits", [row.asDict() for row in counts.collect()])

    files_df = with_file_content(manifest_df, data_dir).select("*", *_checksums())
    state = (
        F.when(F.col("content").isNull(), "missing")
        .when(is_valid_image(F.col("n_bytes")), "whole")
        .otherwise("broken")
    )
    return files_df.select(
        KEY, "split", LABEL, "file_path", "n_bytes", "byte_sum", state.alias("state")
    )


def image_class_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the images partitioned by split and class, the folder layout that image training frameworks read.

    Returns the rows read back from the output, with the index such a framework assigns to each class.
    """
    images_df = load_table(spark, data_dir, "dish_images")
    with_class_df = images_df.withColumn("class_name", class_folder())
    non_null_df = with_class_df.drop(LABEL).dropna(subset=["pixels", "class_name"])
    output = JobOutput(spark, "image_class_folders", output_dir)
    partitioned_df = output.write_table("photos", non_null_df, ["split", "class_name"])

    class_encoder = CategoryCodes.by_sort_order(
        partitioned_df.filter(IS_TRAIN), ["class_name"]
    )
    return class_encoder.transform(
        partitioned_df, {"class_name": "class_index"}
    ).select(
        KEY,
        "split",
        "class_name",
        F.when(F.col("split") != "test", F.col("class_index")).alias("class_index"),
        F.array_size("pixels").cast("long").alias("n_values"),
    )
