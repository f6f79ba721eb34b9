"""Image preprocessing: resizing, normalization, augmentation and batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.batches import configure_arrow_batch_size
from foldsmith.functions.randomness import DEFAULT_SEED
from foldsmith.operators import images
from foldsmith.operators.splits import assign_batches
from foldsmith.sources.tables import load_table
from foldsmith.workspace import ensure_min_parallelism

KEY = "img_name"
LABEL = "label"
IS_TRAIN = "split = 'train'"
# Resize and crop side lengths for thumbnails, in pixels. Full-size images use 256 and 224.
SIDE, CROP_SIDE = 16, 14


def filter_valid_images(images_df: DataFrame) -> DataFrame:
    """Return valid images partitioned for parallel processing, and limit Arrow batches to a few megabytes."""
    configure_arrow_batch_size(images_df.sparkSession)
    return ensure_min_parallelism(images_df.filter(images.is_valid_image()), KEY)


def load_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_images(load_table(spark, data_dir, "dish_images"))


def resize_to_thumbnails(images_df: DataFrame, side: int = SIDE) -> DataFrame:
    """Resize valid images to `side` x `side` without preserving the aspect ratio."""
    return images_df.withColumns(
        {
            "pixels": images.resize_to_square(side),
            "height": F.lit(side),
            "width": F.lit(side),
        }
    )


def image_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each valid image per channel, as pretrained image models expect."""
    return load_valid_images(spark, data_dir).select(
        KEY, "height", "width", images.normalized().alias("normalized")
    )


def image_resize(
    spark: SparkSession, data_dir: str, side: int = SIDE, crop_side: int = CROP_SIDE
) -> DataFrame:
    """Resize each valid image to a square in two ways: `squish` keeps the full image, `crop` the aspect ratio."""
    methods = {
        "squish": (side, images.resize_to_square(side)),
        "crop": (crop_side, images.centre_crop(side, crop_side)),
    }
    variants = (
        F.struct(
            F.lit(method).alias("method"),
            F.lit(size).alias("side"),
            pixels.alias("pixels"),
        )
        for method, (size, pixels) in methods.items()
    )
    return load_valid_images(spark, data_dir).select(KEY, F.inline(F.array(*variants)))


def image_augmentation(
    spark: SparkSession, data_dir: str, copies: int = 2
) -> DataFrame:
    """Return augmented copies of each valid training image, with the sampled affine and lighting parameters.

    The copies help a model learn that the label does not depend on the viewing angle.
    """
    return images.augment(
        load_valid_images(spark, data_dir).filter(IS_TRAIN), KEY, copies
    ).select(
        KEY,
        "copy_number",
        LABEL,
        "height",
        "width",
        "flip",
        "shear",
        "angle",
        "zoom",
        "shift_x",
        "shift_y",
        "light",
        "pixels",
    )


def image_random_crop(
    spark: SparkSession,
    data_dir: str,
    side: int = CROP_SIDE,
    seed: int = DEFAULT_SEED,
    flip_vertically: bool = True,
    rotate: bool = True,
) -> DataFrame:
    """Return a random fixed-size crop of each valid training image, flipped and rotated, with the sampled parameters.

    Cropping keeps a model from relying on the position of the plate. Use a new seed for every epoch.
    """
    random_crop = images.RandomCrop(side, flip_vertically, rotate, seed=seed)
    cropped_df = random_crop.apply(
        load_valid_images(spark, data_dir).filter(IS_TRAIN), KEY
    )
    return cropped_df.select(KEY, LABEL, *images.CROP_PARAM_COLUMNS, "pixels")


def image_mixup(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Blend each labelled training thumbnail with another chosen at random, keeping both labels and their weights.

    Training with mixup reduces overconfidence on noisy labels.
    """
    train_df = load_valid_images(spark, data_dir).filter(IS_TRAIN).dropna(subset=LABEL)
    return images.mix_up(resize_to_thumbnails(train_df), KEY, LABEL, seed)


def image_shuffled_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 64, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each valid image a position and a batch for training outside Spark.

    Training images are shuffled using `seed`. The other splits stay in name order so that predictions
    align with their inputs.
    """
    image_keys = (
        load_table(spark, data_dir, "dish_images")
        .filter(images.is_valid_image())
        .select(KEY, "split")
    )
    return assign_batches(
        image_keys, KEY, batch_size, shuffled=F.expr(IS_TRAIN), by=["split"], seed=seed
    )
