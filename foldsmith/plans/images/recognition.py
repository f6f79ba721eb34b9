"""Dish image classification with a single linear layer or a caller-supplied model."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.batches import apply_matrix_udf, create_local_dataframe
from foldsmith.functions.scores import class_index, join_labels, top_k_labels
from foldsmith.models.examples import ID, cached_for_training
from foldsmith.models.layers import Descent, Layer, Quality, cross_entropy, hinge
from foldsmith.operators import images
from foldsmith.operators.encoding import class_labels
from foldsmith.operators.metrics import accuracy, top_k_accuracy
from foldsmith.operators.ordering import find_best_index
from foldsmith.operators.reshaping import union_all
from foldsmith.plans.images.preparation import (
    IS_TRAIN,
    KEY,
    LABEL,
    SIDE,
    load_valid_images,
    resize_to_thumbnails,
    filter_valid_images,
)
from foldsmith.session import run_concurrently
from foldsmith.sources import storage
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.tables import load_table, get_table_versions
from foldsmith.workspace import materialize, materialize_with_size

# Maps a matrix with one flattened thumbnail per row to a matrix with one score column per class.
ImageModel = Callable[[np.ndarray], np.ndarray]

N_VALUES = SIDE * SIDE * images.CHANNELS
# A linear layer on raw pixels can't learn large rotations or translations, so keep the augmentation mild.
MILD_AUGMENTATION = images.AugmentationPolicy(
    shear=0.05, angle=10.0, zoom=1.1, shift=0.03, light=0.1
)
SOFTMAX = Descent(cross_entropy, rate=1.0, prepare=images.standardise)
HINGE = Descent(hinge, rate=0.3, prepare=images.centre)


def score_images(
    images_df: DataFrame, model: ImageModel, labels: Sequence[int], output: JobOutput
) -> DataFrame:
    """Score valid images with a model and write the test split's top-three predictions as the submission.

    `labels` lists the model's classes in output order. Returns each image's `best_labels`, their string
    form `top_three`, and its `best_score`.
    """
    scored_df = resize_to_thumbnails(images_df).select(
        KEY, "split", LABEL, apply_matrix_udf(model, "pixels").alias("scores")
    )
    ranked_df = scored_df.withColumns(
        {
            "best_labels": top_k_labels("scores", labels),
            "best_score": F.array_max("scores"),
        }
    )
    result = materialize(ranked_df.drop("scores")).withColumn(
        "top_three", join_labels("best_labels")
    )
    output.write_csv(
        "submission", result.filter("split = 'test'"), {KEY: KEY, "top_three": "label"}
    )
    return result


@contextmanager
def _cache_training_examples(
    squares: DataFrame, labels: Sequence[int]
) -> Iterator[DataFrame]:
    """Yield labelled thumbnails in the schema that `Descent` expects, cached until the context exits."""
    materialized = materialize_with_size(
        squares.select(
            F.xxhash64(KEY, "pixels").alias(ID),
            class_index(LABEL, labels).alias("label"),
            F.expr(IS_TRAIN).alias("is_train"),
            F.col("pixels").alias("values"),
        )
    )
    with cached_for_training(
        materialized, materialized.n_rows * N_VALUES, ID
    ) as examples:
        yield examples


def _train(
    squares: DataFrame, labels: Sequence[int], optimizer: Descent, epochs: int
) -> Layer:
    with _cache_training_examples(squares, labels) as examples:
        return optimizer.fit(examples, Layer.untrained(N_VALUES, len(labels)), epochs)


def _predict_val_and_test(
    images_df: DataFrame,
    layer: Layer,
    optimizer: Descent,
    labels: Sequence[int],
    output: JobOutput,
) -> DataFrame:
    """Score the validation and test images and report validation accuracy."""
    holdout_df = images_df.filter(f"NOT {IS_TRAIN}")
    scored_df = score_images(
        holdout_df, lambda pixels: layer(optimizer.prepare(pixels)), labels, output
    )
    predictions = scored_df.withColumn("predicted", F.get("best_labels", 0))
    val_metrics = predictions.filter("split = 'val'").agg(
        accuracy(LABEL, "predicted").alias("accuracy"),
        top_k_accuracy(LABEL, "best_labels").alias("top_three_accuracy"),
    )
    output.report("validation", val_metrics.first().asDict())
    return predictions


def image_hinge_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, epochs: int = 8
) -> DataFrame:
    """Train a hinge-loss linear classifier on raw pixels and predict the top three dishes per held-out image.

    This is the baseline for deeper models.
    """
    output = JobOutput(spark, "image_hinge_classifier", output_dir)
    images_df = load_valid_images(spark, data_dir)
    train_df = images_df.filter(IS_TRAIN).dropna(subset=LABEL)
    labels = class_labels(train_df, LABEL)
    layer = _train(resize_to_thumbnails(train_df), labels, HINGE, epochs)
    return _predict_val_and_test(images_df, layer, HINGE, labels, output).select(
        KEY, "split", LABEL, "predicted", "top_three"
    )


def image_top_three_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 6,
    copies: int = 1,
) -> DataFrame:
    """Train a softmax classifier on the image table and write a submission with the top three dishes per image.

    Adds `copies` augmented versions of each training image. A rerun with the same `output_dir` reuses
    the saved model if it was trained on the same input with the same settings.
    """
    output = JobOutput(spark, "image_top_three_prediction", output_dir)
    raw_df = load_table(spark, data_dir, "dish_images")
    valid_df = filter_valid_images(raw_df)
    train_df = valid_df.filter(IS_TRAIN).dropna(subset=LABEL)
    labels, n_quarantined = run_concurrently(
        spark,
        lambda: class_labels(train_df, LABEL),
        lambda: output.write_table(
            "set_aside", raw_df.filter(~images.is_valid_image()).drop("pixels")
        ).count(),
    )
    output.report("set_aside", {"not_whole": n_quarantined})

    settings = (
        get_table_versions(spark, data_dir, "dish_images"),
        labels,
        epochs,
        copies,
    )
    model_path = output.path("model.npy")
    if not output.is_finished("model", settings):
        with output.step("model", settings):
            augmented_df = union_all(
                [train_df, images.augment(train_df, KEY, copies, MILD_AUGMENTATION)]
            )
            storage.write_bytes(
                spark,
                model_path,
                _train(
                    resize_to_thumbnails(augmented_df), labels, SOFTMAX, epochs
                ).to_bytes(),
            )
            output.report("model_labels", labels)
    layer = Layer.from_bytes(storage.read_bytes(spark, model_path))
    return _predict_val_and_test(valid_df, layer, SOFTMAX, labels, output).select(
        KEY, "split", LABEL, "top_three"
    )


def image_training_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, epochs: int = 20
) -> DataFrame:
    """Train a softmax classifier and return its training and validation loss and accuracy per epoch.

    The model with the best validation accuracy is saved as `model.npy`. Every epoch is checkpointed,
    and a rerun with the same `output_dir` resumes from the last checkpoint.
    """
    output = JobOutput(spark, "image_training_history", output_dir)
    checkpoints = output.part("epochs")
    images_df = (
        load_valid_images(spark, data_dir)
        .filter("split IN ('train', 'val')")
        .dropna(subset=LABEL)
    )
    labels = class_labels(images_df, LABEL)
    settings = get_table_versions(spark, data_dir, "dish_images"), labels

    history = []
    layer = Layer.untrained(N_VALUES, len(labels))
    while len(history) < epochs and checkpoints.is_finished(
        str(len(history) + 1), settings
    ):
        history.append(
            Quality(
                **json.loads(
                    storage.read_bytes(
                        spark, checkpoints.path(f"{len(history) + 1}.json")
                    )
                )
            )
        )
    if len(history) < epochs:
        if history:
            layer = Layer.from_bytes(
                storage.read_bytes(spark, checkpoints.path(f"{len(history)}.npy"))
            )
        with _cache_training_examples(
            resize_to_thumbnails(images_df), labels
        ) as examples:
            for epoch, trained_layer, metrics in SOFTMAX.history(
                examples, layer, len(history) + 1, epochs
            ):
                with checkpoints.step(str(epoch), settings):
                    storage.write_bytes(
                        spark,
                        checkpoints.path(f"{epoch}.npy"),
                        trained_layer.to_bytes(),
                    )
                    checkpoints.report(str(epoch), metrics._asdict())
                history.append(metrics)

    best_epoch = 1 + find_best_index([metrics.val_acc for metrics in history])
    storage.write_bytes(
        spark,
        output.path("model.npy"),
        storage.read_bytes(spark, checkpoints.path(f"{best_epoch}.npy")),
    )
    output.report("model_labels", labels)
    rows = [
        (epoch, *metrics, epoch == best_epoch)
        for epoch, metrics in enumerate(history, start=1)
    ]
    output.write_listing("history", ["epoch", *Quality._fields, "is_best"], rows)
    metrics_ddl = "".join(f"{name} double, " for name in Quality._fields)
    return create_local_dataframe(
        spark, rows, f"epoch int, {metrics_ddl}is_best boolean"
    )
