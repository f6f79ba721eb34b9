"""Tests for image job results not covered by the SQL reference queries."""

import cmath
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from foldsmith.models.compression import Autoencoder
from foldsmith.operators.images import standardise
from foldsmith.plans.images import layout, preparation, quality, recognition
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.schemas import SCHEMAS
from tests.support import read_pandas_df, read_csv_output, read_json_report


def load_decoded_photos(data_dir):
    photos = (
        read_pandas_df(data_dir, "dish_images")
        .dropna(subset=["height", "width", "pixels"])
        .set_index("img_name")
    )
    photos = photos[
        (photos.height > 0)
        & (photos.pixels.map(len) == 3.0 * photos.height * photos.width)
    ]
    return photos.assign(
        image=[
            row.pixels.reshape(int(row.height), int(row.width), 3)
            for row in photos.itertuples()
        ]
    )


def thumbnail(image, side=16):
    rows, columns = (
        [int((i + 0.5) * length / side) for i in range(side)]
        for length in image.shape[:2]
    )
    return image[np.ix_(rows, columns)].ravel()


def test_augmented_pixels_match_reported_parameters(spark, awkward):
    photos = load_decoded_photos(awkward)
    augmented = preparation.image_augmentation(spark, awkward).toPandas()
    assert len(augmented) == 2 * (photos.split == "train").sum()
    bounds = {
        "shear": (-0.2, 0.2),
        "angle": (-180, 180),
        "zoom": (1, 1.2),
        "shift_x": (-0.1, 0.1),
        "light": (0.5, 1.5),
    }
    for name, (low, high) in bounds.items():
        assert augmented[name].between(low, high).all()
        assert augmented[name].is_unique
        assert np.ptp(augmented[name]) > 0.9 * (high - low)

    for sample in augmented.itertuples():
        image, expected = photos.image[sample.img_name], []
        for row, column in np.ndindex(sample.height, sample.width):
            x = column + 0.5 - sample.width / 2
            y = row + 0.5 - sample.height / 2
            sheared = complex((-x if sample.flip else x) + sample.shear * y, y)
            rotated = sheared * cmath.rect(1 / sample.zoom, math.radians(sample.angle))
            source_row = min(
                max(
                    math.floor(rotated.imag + (sample.shift_y + 0.5) * sample.height), 0
                ),
                sample.height - 1,
            )
            source_column = min(
                max(
                    math.floor(rotated.real + (sample.shift_x + 0.5) * sample.width), 0
                ),
                sample.width - 1,
            )
            expected += [
                min(round(int(value) * sample.light), 255)
                for value in image[source_row, source_column]
            ]
        assert list(sample.pixels) == expected


def test_cropped_pixels_match_reported_parameters(spark, awkward):
    photos = load_decoded_photos(awkward)
    crops = preparation.image_random_crop(spark, awkward).toPandas()
    assert len(crops) == (photos.split == "train").sum()
    assert crops.groupby(["flip_x", "flip_y"]).size().min() > len(crops) / 8
    assert np.ptp(crops.angle) > 320
    for crop in crops.itertuples():
        region = photos.image[crop.img_name][crop.crop_top :, crop.crop_left :][
            : crop.crop_height, : crop.crop_width
        ]
        assert region.size == crop.crop_height * crop.crop_width * 3 > 0
        resized = thumbnail(region, 14).reshape(14, 14, 3)[
            :: -1 if crop.flip_y else 1, :: -1 if crop.flip_x else 1
        ]
        expected = np.zeros_like(resized)
        for row, column in np.ndindex(14, 14):
            source_point = (
                complex(column - 6.5, row - 6.5)
                * cmath.rect(1, math.radians(crop.angle))
                + 7
                + 7j
            )
            if 0 <= source_point.real < 14 and 0 <= source_point.imag < 14:
                expected[row, column] = resized[
                    int(source_point.imag), int(source_point.real)
                ]
        assert list(crop.pixels) == list(expected.ravel())
    upright_df = preparation.image_random_crop(
        spark, awkward, flip_vertically=False, rotate=False
    )
    assert upright_df.select("flip_y", "angle").distinct().collect() == [(False, 0)]


def test_score_images_accepts_custom_scoring_function(spark, tmp_path):
    photos_df = spark.createDataFrame(
        [("a", "test", None, 1, 1, [10, 30, 20])], SCHEMAS["dish_images"]
    )
    output = JobOutput(spark, "job", str(tmp_path))
    scored_df = recognition.score_images(
        photos_df, lambda pixels: pixels[:, :3], [7, 8, 9], output
    )
    assert scored_df.select("top_three", "best_score").collect() == [("8 9 7", 30)]
    assert read_csv_output(tmp_path / "job" / "submission").to_dict("list") == {
        "img_name": ["a"],
        "label": ["8 9 7"],
    }


def test_mixup_uses_each_training_photo_as_partner_exactly_once(spark, large):
    photos = load_decoded_photos(large)
    mixup = preparation.image_mixup(spark, large).toPandas()
    train = photos[(photos.split == "train") & photos.label.notna()]
    assert sorted(mixup.img_name) == sorted(mixup.partner) == sorted(train.index)
    assert (mixup.img_name == mixup.partner).mean() < 0.01
    assert mixup.weight.between(0.5, 1).all()
    np.testing.assert_array_equal(mixup.partner_label, photos.label[mixup.partner])
    pixels, partner_pixels = (
        np.stack(photos.image[names].map(thumbnail))
        for names in (mixup.img_name, mixup.partner)
    )
    weight = mixup.weight.to_numpy()[:, None]
    np.testing.assert_allclose(
        np.stack(mixup.mixed), (weight * pixels + (1 - weight) * partner_pixels) / 255
    )


def test_only_training_batches_are_shuffled(spark, awkward, any_size):
    batches = (
        preparation.image_shuffled_batches(spark, awkward, batch_size=10)
        .toPandas()
        .sort_values("img_name")
    )
    assert sorted(batches.img_name) == sorted(load_decoded_photos(awkward).index)
    assert batches.batch.eq(batches.place // 10).all()
    for split, positions in batches.groupby("split").place:
        assert sorted(positions) == list(range(len(positions)))
        correlation = np.corrcoef(positions, range(len(positions)))[0, 1]
        assert (
            abs(correlation) < 4 / np.sqrt(len(positions))
            if split == "train"
            else positions.is_monotonic_increasing
        )


def test_resize_supports_full_size_output(spark, tiny):
    sizes_df = (
        preparation.image_resize(spark, tiny, 256, 224)
        .selectExpr("method", "side", "size(pixels)")
        .distinct()
    )
    assert sorted(sizes_df.collect()) == [
        ("crop", 224, 224 * 224 * 3),
        ("squish", 256, 256 * 256 * 3),
    ]


def test_image_class_folders_is_idempotent(spark, tiny, tmp_path):
    first_run = sorted(layout.image_class_folders(spark, tiny, str(tmp_path)).collect())
    assert (
        sorted(layout.image_class_folders(spark, tiny, str(tmp_path)).collect())
        == first_run
    )
    assert (
        tmp_path
        / "image_class_folders"
        / "photos.parquet"
        / "split=test"
        / "class_name=0"
    ).is_dir()


def test_autoencoder_reconstruction_beats_mean_baseline(spark, large, tmp_path):
    actual = quality.image_compact_codes(spark, large, str(tmp_path)).toPandas()
    pixels = (
        np.stack(load_decoded_photos(large).image[actual.img_name].map(thumbnail)) / 255
    )
    autoencoder = Autoencoder.from_bytes(
        (tmp_path / "image_compact_codes" / "autoencoder.npz").read_bytes()
    )
    np.testing.assert_allclose(
        actual.mse,
        ((autoencoder.decode(np.stack(actual.code)) - pixels) ** 2).mean(axis=1),
    )
    train_mean = pixels[actual.split == "train"].mean(axis=0)
    np.testing.assert_allclose(
        actual.baseline_mse, ((train_mean - pixels) ** 2).mean(axis=1)
    )
    val = actual[actual.split == "val"]
    assert val.mse.mean() < 0.4 * val.baseline_mse.mean()


@pytest.mark.parametrize(
    "job", [recognition.image_top_three_prediction, recognition.image_hinge_classifier]
)
def test_top_three_accuracy_exceeds_threshold(spark, large, tmp_path, job):
    actual = job(spark, large, str(tmp_path)).toPandas().set_index("img_name")
    photos = load_decoded_photos(large)
    assert sorted(actual.index) == sorted(photos.index[photos.split != "train"])
    top_labels = actual.top_three.map(lambda text: set(map(int, text.split())))
    assert all(
        len(labels) == 3 and labels <= set(photos.label) for labels in top_labels
    )
    accuracy = np.mean(
        [
            label in labels
            for label, labels in zip(actual.label, top_labels)
            if not np.isnan(label)
        ]
    )
    assert accuracy > 0.65
    assert read_json_report(tmp_path / job.__name__ / "validation.json")[
        "top_three_accuracy"
    ] == pytest.approx(accuracy)
    submission = (
        read_csv_output(tmp_path / job.__name__ / "submission")
        .set_index("img_name")
        .label
    )
    assert submission.to_dict() == actual.top_three[actual.split == "test"].to_dict()


def test_prediction_rerun_reuses_saved_model(spark, awkward, tmp_path):
    first_run = sorted(
        recognition.image_top_three_prediction(spark, awkward, str(tmp_path)).collect()
    )
    output_dir = tmp_path / "image_top_three_prediction"
    model_mtime = (output_dir / "model.npy").stat().st_mtime_ns
    assert (
        sorted(
            recognition.image_top_three_prediction(
                spark, awkward, str(tmp_path)
            ).collect()
        )
        == first_run
    )
    assert (output_dir / "model.npy").stat().st_mtime_ns == model_mtime
    n_invalid = len(read_pandas_df(awkward, "dish_images")) - len(
        load_decoded_photos(awkward)
    )
    assert read_json_report(output_dir / "set_aside.json") == {"not_whole": n_invalid}


def test_saved_model_is_not_reused_when_input_changes(spark, tiny, tmp_path):
    photos = pq.read_table(f"{tiny}/dish_images.parquet")
    models = []
    for table in (
        photos,
        pa.concat_tables(
            [photos, photos.set_column(0, "img_name", pc.utf8_upper(photos[0]))]
        ),
    ):
        pq.write_table(table, tmp_path / "dish_images.parquet")
        recognition.image_top_three_prediction(
            spark, str(tmp_path), str(tmp_path), epochs=1
        )
        models.append(
            (tmp_path / "image_top_three_prediction" / "model.npy").read_bytes()
        )
    assert models[0] != models[1]
