"""Organise encoded image files into class folders, then decode and score them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.batches import from_ragged
from foldsmith.functions.scores import class_index, join_labels, top_k_labels
from foldsmith.functions.strings import base_name
from foldsmith.models.networks import SavedNetwork
from foldsmith.operators.encoding import class_labels
from foldsmith.operators.images import CHANNELS, resize_to_square
from foldsmith.operators.metrics import top_k_accuracy
from foldsmith.operators.reshaping import union_with_source
from foldsmith.plans.images.layout import MANIFEST_SCHEMA, SPLITS, class_folder
from foldsmith.plans.images.preparation import IS_TRAIN, KEY, SIDE
from foldsmith.sources.delimited import read_csv
from foldsmith.sources.files import copy_files, read_labelled_folder
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.png import decode_png
from foldsmith.sources.schemas import drop_fields
from foldsmith.workspace import materialize

EXTENSION = ".png"
IMAGES_PER_BATCH = 64


def _remove_suffix(column: Column, suffix: str) -> Column:
    return F.when(
        column.endswith(suffix), F.left(column, F.length(column) - len(suffix))
    ).otherwise(column)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_indices in batched(range(len(batch)), IMAGES_PER_BATCH):
            chunk = batch.slice(row_indices[0], len(row_indices))
            decoded = [decode_png(content) for content in chunk["content"].to_pylist()]
            images = [
                np.zeros((0, 0, CHANNELS)) if image is None else image
                for image in decoded
            ]
            heights, widths, channels = np.array(
                [image.shape for image in images], np.int32
            ).T
            pixels = from_ragged(
                np.concatenate(images, axis=None).astype(np.int16),
                heights * widths * channels,
            )
            metadata = {name: chunk[name] for name in ("file_path", "label")}
            yield pa.record_batch(
                metadata | {"height": heights, "width": widths, "pixels": pixels}
            )


def load_class_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per `<split>_set/<class_name>/<img_name>.png` file, with null image data if `decoded` is false."""
    files_df = read_labelled_folder(spark, data_dir).filter(
        F.col("file_path").rlike("^[^/]+_set/[^/]+/[^/]+$")
    )
    images_df = files_df.mapInArrow(
        _decode_batches,
        "file_path string, label string, height int, width int, pixels array<smallint>",
    )
    is_decoded = F.col("height") > 0
    return images_df.select(
        _remove_suffix(base_name("file_path"), EXTENSION).alias(KEY),
        "file_path",
        _remove_suffix(F.substring_index("file_path", "/", 1), "_set").alias("split"),
        F.col("label").alias("class_name"),
        is_decoded.alias("decoded"),
        *(
            F.when(is_decoded, F.col(name)).alias(name)
            for name in ("height", "width", "pixels")
        ),
    )


def copy_to_class_folders(source_dir: str, output: JobOutput) -> str:
    """Copy each source file into its class folder and return the root directory of those folders."""
    schema = drop_fields(MANIFEST_SCHEMA, "height", "width")
    manifests = {
        split: read_csv(output.spark, f"{source_dir}/{split}_manifest.csv", schema)
        for split in SPLITS
    }
    split_dir = F.concat("split", F.lit("_set/"))
    file_name = F.concat(KEY, F.lit(EXTENSION))
    path_cols = F.concat(split_dir, file_name).alias("source"), F.concat(
        split_dir, class_folder(), F.lit("/"), file_name
    ).alias("target")
    target_dir = output.path("classes")
    output.report(
        "files",
        copy_files(
            union_with_source(manifests, "split").select(*path_cols).dropna(),
            source_dir,
            target_dir,
        ),
    )
    return target_dir


def ingest_photo_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy PNG files from flat split folders into class folders and write the decoded images as a table.

    Expects `<split>_set/<img_name>.png`, with names and labels in `<split>_manifest.csv`. Missing files
    are counted, corrupt files get null pixels, and unlabelled training images are skipped. A rerun
    with the same `output_dir` copies only the files that aren't there yet.
    """
    output = JobOutput(spark, "ingest_photo_files", output_dir)
    images_df = output.write_table(
        "photos", load_class_folders(spark, copy_to_class_folders(data_dir, output))
    )
    label_index = class_index(
        "class_name", class_labels(images_df.filter(IS_TRAIN), "class_name") or [""]
    )
    indexed_df = images_df.withColumn(
        "class_index", F.when(F.col("split") != "test", label_index)
    )
    image_cols = "decoded", "height", "width", "pixels"
    return indexed_df.select(
        KEY, "file_path", "split", "class_name", "class_index", *image_cols
    )


def score_photo_folders(
    spark: SparkSession,
    data_dir: str,
    network: str,
    side: int = SIDE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict class probabilities for PNG class folders with a saved network and write a top-three submission.

    `network` is the path to an ONNX model that takes `side` x `side` x 3 images scaled to [0, 1] and returns
    a probability for each training class, ordered lexicographically by name. Files that can't be decoded
    are quarantined in the `set_aside` table.
    """
    output = JobOutput(spark, "score_photo_folders", output_dir)
    images_df = load_class_folders(spark, data_dir)
    resized_df = materialize(
        images_df.withColumn("pixels", resize_to_square(side)).drop("height", "width")
    )
    output.report(
        "set_aside",
        {
            "not_decoded": output.write_table(
                "set_aside", resized_df.filter("NOT decoded")
            ).count()
        },
    )

    classes = class_labels(resized_df.filter(IS_TRAIN), "class_name")
    network_outputs = (
        SavedNetwork.load(spark, network, side).outputs("pixels")
        if classes
        else F.lit(None)
    )
    probabilities = network_outputs.cast("array<double>").alias("probabilities")
    scored_df = materialize(
        resized_df.filter("decoded").select(KEY, "split", "class_name", probabilities)
    )
    top_labels = top_k_labels("probabilities", classes).cast("array<string>")
    val_metrics = scored_df.filter("split = 'val'").agg(
        top_k_accuracy("class_name", top_labels).alias("top_three_accuracy")
    )
    output.report("validation", val_metrics.first().asDict())
    result = scored_df.select(
        KEY, "split", "probabilities", join_labels(top_labels).alias("top_three")
    )
    output.write_csv(
        "submission", result.filter("split = 'test'"), {KEY: KEY, "top_three": "label"}
    )
    return result
