"""Preprocessing and augmentation for DataFrames of decoded images.

An image is a row with `height`, `width` and `pixels`, a flat RGB array in row-major, channels-last
(HWC) order. Pixel operations use NumPy indexing on Arrow batches, because Spark interprets
higher-order array functions one element at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.batches import (
    from_matrix,
    from_ragged,
    apply_arrow_udf,
    to_matrix,
    to_ragged,
)
from foldsmith.functions.randomness import DEFAULT_SEED, random_sort_key, uniform
from foldsmith.functions.scalar import ColumnOrName
from foldsmith.workspace import materialize_with_size

CHANNELS = 3
WHITE = 255
# Per-channel RGB statistics used to standardise the input of ImageNet models.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)
MIXUP_POOL_SIZE = 128
CROP_PARAM_COLUMNS = (
    "crop_top",
    "crop_left",
    "crop_height",
    "crop_width",
    "flip_x",
    "flip_y",
    "angle",
)

ARRAY_TYPES = {np.int16: "array<smallint>", np.float64: "array<double>"}


def is_valid_image(n_values: Column | None = None) -> Column:
    """Return whether the image has positive dimensions and exactly height x width x 3 values."""
    n_values = F.array_size("pixels") if n_values is None else n_values
    expected = F.expr(
        f"if(height > 0 AND width > 0, double(height) * width * {CHANNELS}, NULL)"
    )
    return F.coalesce(n_values == expected, F.lit(False))


def map_images(
    function: Callable[..., np.ndarray],
    *extra_columns: ColumnOrName,
    dtype: type = np.int16,
) -> Column:
    """Call `function` with each image (height x width x 3) and its `extra_columns` values. Images must be valid."""

    def map_batch(pixels: pa.Array, *columns: pa.Array) -> pa.Array:
        values, offsets = to_ragged(pixels)
        rows = zip(
            offsets[:-1], offsets[1:], *(column.to_pylist() for column in columns)
        )
        results = [
            function(values[start:end].reshape(height, width, CHANNELS), *args).ravel()
            for start, end, height, width, *args in rows
        ]
        return from_ragged(
            np.concatenate(results).astype(dtype, copy=False), list(map(len, results))
        )

    return apply_arrow_udf(
        map_batch, ARRAY_TYPES[dtype], "pixels", "height", "width", *extra_columns
    )


def _source_indices(length: int, scaled_length: int, crop_length: int) -> np.ndarray:
    """Return the source indices for resizing an axis to `scaled_length` and centre-cropping to `crop_length`."""
    start = (scaled_length - crop_length) // 2
    return (
        np.arange(2 * start + 1, 2 * (start + crop_length), 2)
        * length
        // (2 * scaled_length)
    )


def _resample(
    side: int, get_indices: Callable[[int, int], Iterable[np.ndarray]]
) -> Column:
    """Resample to a square using the row and column indices from `get_indices(height, width)`.

    Null pixels stay null. Images of the same shape in a batch are gathered in one vectorised operation.
    """

    def resample_batch(
        pixels: pa.Array, heights: pa.Array, widths: pa.Array
    ) -> pa.Array:
        values, offsets = to_ragged(pixels)
        sizes = np.column_stack(
            [size.fill_null(0).to_numpy() for size in (heights, widths)]
        )
        shapes, shape_ids = np.unique(
            sizes * (np.diff(offsets) > 0)[:, None], axis=0, return_inverse=True
        )
        resampled = np.zeros((len(pixels), side * side, CHANNELS), np.int16)
        for shape_id in np.flatnonzero(shapes.all(axis=1)):
            (rows, columns), image_idx = get_indices(
                *shapes[shape_id].tolist()
            ), np.flatnonzero(shape_ids == shape_id)
            pixel_idx = (
                offsets[image_idx, None] // CHANNELS
                + (rows[:, None] * shapes[shape_id, 1] + columns).ravel()
            )
            resampled[image_idx] = values.reshape(-1, CHANNELS).take(pixel_idx, axis=0)
        output_offsets = np.arange(len(pixels) + 1, dtype=np.int32) * (
            side * side * CHANNELS
        )
        return pa.ListArray.from_arrays(
            output_offsets, resampled.ravel(), mask=pixels.is_null()
        )

    return apply_arrow_udf(
        resample_batch, ARRAY_TYPES[np.int16], "pixels", "height", "width"
    )


def resize_to_square(side: int) -> Column:
    """Resize to a square with nearest-neighbour interpolation, ignoring the aspect ratio."""
    return _resample(
        side, lambda *shape: (_source_indices(length, side, side) for length in shape)
    )


def centre_crop(short_side: int, side: int) -> Column:
    """Resize the shorter side to `short_side`, then crop a square from the centre."""
    if not 0 < side <= short_side:
        raise ValueError(f"A crop of {side} doesn't fit into a side of {short_side}")
    return _resample(
        side,
        lambda *shape: (
            _source_indices(n, short_side * n // min(shape), side) for n in shape
        ),
    )


def standardise(values: np.ndarray) -> np.ndarray:
    """Scale channels-last pixel values to [0, 1] and standardise each channel."""
    return (
        (values.reshape(-1, CHANNELS) / WHITE - CHANNEL_MEANS) / CHANNEL_STDS
    ).reshape(values.shape)


def centre(values: np.ndarray) -> np.ndarray:
    """Scale pixel values to [-0.5, 0.5], as zero-centred inputs suit gradient descent."""
    return values / WHITE - 0.5


def normalized(pixels: ColumnOrName = "pixels") -> Column:
    """Apply `standardise` to a column of valid images."""

    def standardise_batch(batch: pa.Array) -> pa.Array:
        values, offsets = to_ragged(batch)
        return from_ragged(standardise(values), np.diff(offsets))

    return apply_arrow_udf(standardise_batch, "array<double>", pixels)


@dataclass(frozen=True)
class AugmentationPolicy:
    """Bounds for random augmentations. Angles are in degrees and shifts are fractions of the image size."""

    flip_chance: float = 0.5
    shear: float = 0.2
    angle: float = 180.0
    zoom: float = 1.2
    shift: float = 0.1
    light: float = 0.5
    seed: int = 78

    def draws(self, *keys: str) -> dict[str, Column]:
        """Sample each augmentation parameter independently and uniformly, in order of application."""
        ranges = {
            "shear": (-self.shear, self.shear),
            "angle": (-self.angle, self.angle),
            "zoom": (1.0, self.zoom),
            "shift_x": (-self.shift, self.shift),
            "shift_y": (-self.shift, self.shift),
            "light": (1 - self.light, 1 + self.light),
        }
        params = {"flip": uniform(self.seed, *keys, F.lit("flip")) < self.flip_chance}
        for name, (low, high) in ranges.items():
            params[name] = uniform(self.seed, *keys, F.lit(name), low=low, high=high)
        return params


def _inverse_affine_offsets(
    height: int,
    width: int,
    angle: float,
    flip: bool = False,
    shear: float = 0.0,
    zoom: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (y, x) source coordinates of each output pixel, relative to the image centre."""
    y = (np.arange(height) + (1 - height) / 2)[:, None]
    x = (np.arange(width) + (1 - width) / 2) * (-1 if flip else 1) + shear * y
    cos = math.cos(math.radians(angle)) / zoom
    sin = math.sin(math.radians(angle)) / zoom
    return x * sin + y * cos, x * cos - y * sin


def _warp(
    image: np.ndarray,
    flip: bool,
    shear: float,
    angle: float,
    zoom: float,
    right: float,
    down: float,
    light: float,
) -> np.ndarray:
    """Apply an affine warp by inverse mapping, clamping at the borders, then scale the brightness."""
    height, width = image.shape[:2]
    y, x = _inverse_affine_offsets(height, width, angle, flip, shear, zoom)
    columns = (x + (right + 0.5) * width).clip(0, width - 1).astype(np.intp)
    rows = (y + (down + 0.5) * height).clip(0, height - 1).astype(np.intp)
    return np.minimum(
        np.rint(image.reshape(-1, CHANNELS).take(rows * width + columns, 0) * light),
        WHITE,
    )


def augment(
    images: DataFrame,
    key: str,
    copies: int,
    policy: AugmentationPolicy = AugmentationPolicy(),
) -> DataFrame:
    """Return `copies` augmentations per image, with `copy_number` and the sampled parameters. Images must be valid."""
    params = policy.draws(key, "copy_number")
    replicated = images.withColumn(
        "copy_number", F.explode(F.lit(list(range(copies))).cast("array<int>"))
    )
    return replicated.withColumns(params).withColumn(
        "pixels", map_images(_warp, *params)
    )


@dataclass(frozen=True)
class RandomCrop:
    """A crop of random area and aspect ratio, resized to a square, randomly flipped and rotated with black fill."""

    side: int
    flip_vertically: bool = True
    rotate: bool = True
    min_area: float = 0.08
    max_ratio: float = 4 / 3
    attempts: int = 10
    seed: int = DEFAULT_SEED

    def apply(self, images: DataFrame, key: str) -> DataFrame:
        """Replace `pixels` with a random crop and add the sampled `CROP_PARAM_COLUMNS`. Images must be valid."""

        def sample_param(
            name: str, *extra_keys: Column, low: float = 0.0, high: float = 1.0
        ) -> Column:
            return uniform(self.seed, key, F.lit(name), *extra_keys, low=low, high=high)

        def sample_box(attempt: Column) -> Column:
            area = (
                sample_param("area", attempt, low=self.min_area)
                * F.col("height")
                * F.col("width")
            )
            ratio = F.pow(self.max_ratio, sample_param("ratio", attempt, low=-1.0))
            return F.struct(
                F.rint(F.sqrt(area / ratio)).alias("height"),
                F.rint(F.sqrt(area * ratio)).alias("width"),
            )

        def fits_image(box: Column) -> Column:
            return box["height"].between(1, F.col("height")) & box["width"].between(
                1, F.col("width")
            )

        boxes = F.filter(
            F.transform(F.sequence(F.lit(1), F.lit(self.attempts)), sample_box),
            fits_image,
        )
        params = {
            "flip_x": sample_param("flip_x") < 0.5,
            "flip_y": sample_param("flip_y") < 0.5 * self.flip_vertically,
            "angle": (
                sample_param("angle", low=-180.0, high=180.0)
                if self.rotate
                else F.lit(0.0)
            ),
        }
        for edge, dim, other_dim in ("top", "height", "width"), (
            "left",
            "width",
            "height",
        ):
            # If no attempt fits, fall back to the largest centre crop with an allowed aspect ratio.
            size = F.coalesce(
                f"_box.{dim}", F.least(dim, F.rint(F.col(other_dim) * self.max_ratio))
            )
            max_offset = F.col(dim) - size
            offset = F.when(F.isnull("_box"), max_offset / 2).otherwise(
                sample_param(edge) * (max_offset + 1)
            )
            params |= {
                f"crop_{edge}": F.floor(offset).cast("int"),
                f"crop_{dim}": size.cast("int"),
            }
        with_params = (
            images.withColumn("_box", F.get(boxes, 0)).withColumns(params).drop("_box")
        )
        pixels = map_images(partial(_apply_crop, self.side), *CROP_PARAM_COLUMNS)
        return with_params.withColumns(
            {"pixels": pixels, "height": F.lit(self.side), "width": F.lit(self.side)}
        )


def _apply_crop(
    side: int,
    image: np.ndarray,
    top: int,
    left: int,
    height: int,
    width: int,
    flip_x: bool,
    flip_y: bool,
    angle: float,
) -> np.ndarray:
    rows = top + _source_indices(height, side, side)[:: -1 if flip_y else 1]
    columns = left + _source_indices(width, side, side)[:: -1 if flip_x else 1]
    coords = np.floor(
        np.add(_inverse_affine_offsets(side, side, angle), side / 2)
    ).astype(np.intp)
    in_bounds = ((coords >= 0) & (coords < side)).all(axis=0)
    return (
        image[rows.take(coords[0], mode="clip"), columns.take(coords[1], mode="clip")]
        * in_bounds[..., None]
    )


def mix_up(
    images: DataFrame, key: str, label: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply mixup to images of equal size, using each image as a random partner exactly once.

    Returns `partner`, `partner_label`, the image's own `weight` in [0.5, 1], and `mixed` values
    in [0, 1]. Images are hashed into small pools and paired with the next image in their pool,
    wrapping around at the end, so the pixels are shuffled once and never joined.
    """

    def blend_batch(
        pixels: pa.Array, partner_pixels: pa.Array, weights: pa.Array
    ) -> pa.Array:
        weight = weights.to_numpy()[:, None]
        return from_matrix(
            (weight * to_matrix(pixels) + (1 - weight) * to_matrix(partner_pixels))
            / WHITE
        )

    materialized = materialize_with_size(images.select(key, label, "pixels"))
    pool = F.pmod(
        random_sort_key(seed, key, F.lit("pool")),
        F.lit(materialized.n_rows // MIXUP_POOL_SIZE + 1),
    )
    pool_window = Window.partitionBy("pool").orderBy("seat", key)
    image = F.struct(key, label, "pixels")
    next_image = F.coalesce(
        F.lead(image).over(pool_window), F.nth_value(image, 1).over(pool_window)
    )
    # Sample max(w, 1 - w) for w ~ Beta(1/2, 1/2), so most blends stay close to the original image.
    weight = (1 + F.sin(uniform(seed, key, F.lit("weight"), high=math.pi / 2))) / 2
    pooled = materialized.rows.withColumns(
        {"pool": pool, "seat": random_sort_key(seed, key)}
    )
    paired = pooled.withColumns({"other": next_image, "weight": weight})
    partner = F.col("other")
    return paired.select(
        key,
        label,
        partner[key].alias("partner"),
        partner[label].alias("partner_label"),
        "weight",
        apply_arrow_udf(
            blend_batch, "array<double>", "pixels", partner["pixels"], "weight"
        ).alias("mixed"),
    )
