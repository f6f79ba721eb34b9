import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldsmith.functions import dates, geo, randomness, scalar, strings
from foldsmith.functions.sqltext import literal, quoted
from tests.awkward import EDGE_CASE_STRINGS


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, sql_type="double"):
        df = spark.sql(
            f"SELECT explode(cast(array({', '.join(map(literal, values))}) AS array<{sql_type}>)) AS x"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def point(latitude, longitude):
    return geo.Point(F.lit(latitude).cast("double"), F.lit(longitude).cast("double"))


def test_sql_quoting_preserves_special_characters(spark, evaluate):
    assert evaluate("x", EDGE_CASE_STRINGS, "string") == EDGE_CASE_STRINGS
    assert spark.range(1).toDF("a.`b`").selectExpr(quoted("a.`b`")).columns == ["a.`b`"]


def test_ratio_returns_null_on_division_by_zero(evaluate):
    assert evaluate(scalar.ratio(F.lit(6.0), "x"), [2, 0, None]) == [3, None, None]
    assert evaluate(scalar.ratio(F.lit(6.0), "x", offset=1), [2, -1]) == [2, None]


def test_flag_and_positive_part_map_null_to_zero(evaluate):
    assert evaluate(scalar.flag(F.col("x") > 0), [2, -1, None]) == [1, 0, 0]
    assert evaluate(scalar.positive_part("x"), [2, -1, None]) == [2, 0, 0]


def test_log_target_round_trips(evaluate):
    assert evaluate(
        scalar.log_target(scalar.log_target("x"), inverse=True), [0, 59]
    ) == pytest.approx([0, 59])


def test_recode_preserves_unmapped_values_and_map_values_uses_default(evaluate):
    groups = {"Mr": ["Dr"], "Mrs": ["Mme", "Dr"]}
    assert evaluate(
        scalar.recode("x", groups), ["Dr", "Mme", "Sgt", None], "string"
    ) == ["Mr", "Mrs", "Sgt", None]
    assert evaluate(
        scalar.map_values("x", groups, "?"), ["Dr", "Sgt", None], "string"
    ) == ["Mr", "?", "?"]


def test_bins_include_their_upper_edge(evaluate):
    values = [-1, 0, 0.5, 6, 6.5, 12, 13, None]
    assert evaluate(scalar.bin_fixed("x", [0, 6, 12]), values) == [
        None,
        None,
        0,
        0,
        1,
        1,
        None,
        None,
    ]
    assert evaluate(scalar.count_edges_below("x", [0, 6, 6]), values) == [
        0,
        0,
        1,
        1,
        3,
        3,
        3,
        None,
    ]
    assert evaluate(scalar.count_edges_below("x", []), [1]) == [None]


def test_haversine_and_manhattan_distances(spark):
    origin = point(0, 0)
    quarter_circumference = math.pi / 2 * geo.EARTH_RADIUS_KM
    actual = spark.range(1).select(
        geo.haversine_km(origin, point(90, 0)),
        geo.haversine_km(point(33.3, 10), point(-33.3, -170)),
        geo.haversine_km(origin, point(None, 0)),
        geo.manhattan_km(origin, point(-90, 90)),
    )
    assert actual.first() == pytest.approx(
        (
            quarter_circumference,
            2 * quarter_circumference,
            None,
            2 * quarter_circumference,
        )
    )


def test_bearings_match_cardinal_directions(spark):
    targets = [(1, 0), (0, 1), (-1, 0), (0, -1), (0, 0)]
    actual = spark.range(1).select(
        *(geo.bearing_deg(point(0, 0), point(*target)) for target in targets)
    )
    assert actual.first() == pytest.approx((0, 90, 180, -90, 0))


def test_grid_cells_round_half_to_even_and_preserve_signs(spark):
    points = [(40.7645, -73.9805), (-0.0004, 0.0025), (-90, -180)]
    actual = spark.range(1).select(
        *(geo.format_grid_cell(geo.grid_cell(point(*coords))) for coords in points)
    )
    assert actual.first() == ("40764,-73980", "0,2", "-90000,-180000")


def test_calendar_parts_use_iso_weeks_that_start_on_monday(spark):
    df = spark.range(1).select(
        dates.parse_timestamp(F.lit("2016-01-03 07:05:09")).alias("time")
    )
    actual = df.withColumns(dates.calendar_parts("time", "at")).first()
    assert actual == (datetime.datetime(2016, 1, 3, 7, 5, 9), 1, 53, 3, 6, 7)


def test_string_extraction_returns_null_when_no_match(evaluate):
    names = ["Vale, Dr. Jo. K, Jr", "Vale, Jo", "Vale"]
    assert evaluate(
        strings.split_token("x", [(", ", 1), (".", 0)]), names, "string"
    ) == ["Dr", "Jo", None]
    assert evaluate(strings.extract_pattern("x", r" (\w+)\."), names, "string") == [
        "Dr",
        None,
        None,
    ]


def test_words_are_runs_of_unicode_letters_and_digits(evaluate):
    assert evaluate(strings.words("x"), ["Über p53_Β-cell", None], "string") == [
        ["über", "p53", "β", "cell"],
        [],
    ]


def test_hashed_fold_uses_portable_hash(evaluate):
    assert evaluate(randomness.hashed_fold("x", 1000), [42], "long") == [
        3727124872 % 1000
    ]


def test_uniform_samples_cover_range_and_differ_by_seed(spark):
    samples = (
        spark.range(20_000)
        .select(*(randomness.uniform(seed, "id", low=-1, high=3) for seed in (1, 2)))
        .toPandas()
    )
    np.testing.assert_allclose(
        samples.quantile([0, 0.25, 0.5, 1]).T, [[-1, 0, 1, 3]] * 2, atol=0.06
    )
    assert abs(samples.corr().iloc[0, 1]) < 0.03
