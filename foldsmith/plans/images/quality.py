"""Evaluation of image model outputs: class scores, latent vectors and reconstructions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.scalar import flag
from foldsmith.models.compression import Autoencoder
from foldsmith.operators.images import CHANNELS, WHITE
from foldsmith.operators.metrics import (
    class_score_losses,
    reconstruction_errors,
    with_overall_group,
)
from foldsmith.plans.images.preparation import (
    IS_TRAIN,
    KEY,
    LABEL,
    SIDE,
    load_valid_images,
    resize_to_thumbnails,
)
from foldsmith.sources import storage
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.tables import load_table
from foldsmith.workspace import materialize


def reconstruction_report(
    images_df: DataFrame, reconstructed_col: str = "rebuilt"
) -> DataFrame:
    """Compute the mean reconstruction errors of valid images per split, weighting each image equally."""
    errors = images_df.select(
        "split",
        reconstruction_errors("pixels", reconstructed_col, WHITE).alias("errors"),
    )
    return errors.groupBy("split").agg(
        F.count("*").alias("n_images"),
        F.avg("errors.mse").alias("mse"),
        F.avg("errors.cross_entropy").alias("cross_entropy"),
    )


def class_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracies and losses from a classifier's raw scores, per true class and overall (-1).

    Scores are read from the `embeddings` table. The per-class rows show where the model
    underperforms.
    """
    loss_structs = load_table(spark, data_dir, "embeddings").select(
        LABEL, class_score_losses(LABEL, "embedding").alias("of")
    )
    losses = loss_structs.select(LABEL, F.inline(F.array("of"))).dropna(subset="rank")
    return (
        with_overall_group(losses, LABEL)
        .groupBy(LABEL)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(flag(F.col("rank") < 1)).alias("accuracy"),
            F.avg(flag(F.col("rank") < 3)).alias("top_three_accuracy"),
            *(
                F.avg(loss).alias(loss)
                for loss in ("cross_entropy", "smoothed_entropy", "hinge")
            ),
        )
    )


def image_compact_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    code_size: int = 32,
) -> DataFrame:
    """Fit an autoencoder and return each valid image's latent vector and reconstruction error.

    The latent vectors serve as cheap features. `baseline_mse` is the error of always predicting the mean
    training image.
    """
    output = JobOutput(spark, "image_compact_codes", output_dir)
    thumbnails_df = materialize(
        resize_to_thumbnails(load_valid_images(spark, data_dir))
    )
    autoencoder = Autoencoder.fit(
        thumbnails_df.filter(IS_TRAIN),
        "pixels",
        SIDE * SIDE * CHANNELS,
        code_size,
        WHITE,
    )
    storage.write_bytes(spark, output.path("autoencoder.npz"), autoencoder.to_bytes())
    encoded_df = materialize(
        thumbnails_df.withColumn("coded", autoencoder.round_trip("pixels")).select(
            KEY, "split", "coded.*"
        )
    )
    val_metrics = encoded_df.filter("split = 'val'").agg(
        *(F.avg(name).alias(name) for name in ("mse", "baseline_mse"))
    )
    output.report("validation", val_metrics.first().asDict())
    return encoded_df
