"""Streaming job output must be unaffected by micro-batch boundaries, restarts and batch replays."""

import math

import pyarrow.parquet as pq
import pytest

from foldsmith.operators.joins import Lookup
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.tables import load_table, stream_table
from foldsmith.streaming.credit import (
    score_arriving_applications,
    track_payment_features,
)
from foldsmith.streaming.tables import UpsertTable
from foldsmith.streaming.traffic import track_hourly_traffic
from tests.support import assert_tables_equal


@pytest.mark.parametrize("table", ["trips", "installment_payments", "applications"])
def test_output_after_restart_and_replay_matches_single_batch(
    spark, awkward, tmp_path, table, any_size
):
    def run_job(input_path, job_name):
        stream = stream_table(spark, str(input_path), table, files_per_batch=3)
        output = JobOutput(spark, job_name, str(tmp_path))
        if table == "applications":
            return score_arriving_applications(
                stream, load_table(spark, awkward, "installment_payments"), output
            )
        return (track_hourly_traffic if table == "trips" else track_payment_features)(
            stream, output
        )

    source_table = pq.read_table(f"{awkward}/{table}.parquet")
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    rows_per_file = len(source_table) // 7 + 1
    for part in range(4):
        pq.write_table(
            source_table.slice(part * rows_per_file, rows_per_file),
            input_dir / f"{part}.parquet",
        )
    run_job(input_dir, "stopped")

    # Simulate a crash after the second batch was written but before Spark recorded it in the commit log.
    for commit_file in (tmp_path / "stopped" / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    for part in range(4, 7):
        pq.write_table(
            source_table.slice(part * rows_per_file, rows_per_file),
            input_dir / f"{part}.parquet",
        )
    assert_tables_equal(
        run_job(input_dir, "stopped").toArrow(),
        run_job(f"{awkward}/{table}.parquet", "whole").toArrow(),
    )


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path / "table"),
        "key long, value long",
        ["key"],
        1,
        compact_every=3,
    )
    assert table.read().isEmpty()
    for batch_id, updates in enumerate(
        [[(1, 1), (2, 2)], [(1, 10)], [], [(3, 3)], [(4, 4)], [(2, None)]]
    ):
        table.upsert(spark.createDataFrame(updates, table.schema), batch_id)
    assert sorted(table.read().collect()) == [(1, 10), (2, None), (3, 3), (4, 4)]
    assert sorted(table.read(before=2).collect()) == [(1, 10), (2, 2)]
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "table"), "key long", ["key"])
    spark.range(5).toDF("key").write.parquet(f"{table.folder}/batch=0")
    assert table.read().isEmpty()
    table.upsert(spark.range(1).toDF("key"), 0)
    assert table.read().collect() == [(0,)]


def test_upsert_table_prunes_buckets_and_compacts_incrementally(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path / "table"),
        "key long, value long",
        ["key"],
        n_buckets=4,
        compact_every=2,
    )
    for batch_id, n_keys in enumerate([100, 100, 1]):
        table.upsert(
            spark.range(n_keys).selectExpr("id AS key", f"{batch_id}L AS value"),
            batch_id,
        )
    assert 1 < spark.read.parquet(f"{table.folder}/batch=2").count() < 75
    assert sorted(table.read().collect()) == [
        (0, 2),
        *((key, 1) for key in range(1, 100)),
    ]
    matched_df = table.read(among=Lookup.of(spark.sql("SELECT 7L AS key"), ["key"]))
    assert matched_df.collect() == [(7, 1)]
    assert len({path.split("/")[-2] for path in matched_df.inputFiles()}) == 1


def make_input_stream(spark, base_dir, table, *batch_queries):
    """Create a stream of synthetic rows from SQL queries that supply only the relevant columns."""
    for sql in batch_queries:
        spark.sql(sql).coalesce(1).write.mode("append").parquet(f"{base_dir}/{table}")
    return stream_table(spark, f"{base_dir}/{table}", table, files_per_batch=1)


def test_payment_features_accumulate_across_batches(spark, tmp_path):
    alias = "t(sk_id_curr, num_instalment_version, days_instalment, days_entry_payment, amt_instalment, amt_payment)"
    first = "(1L, 1D, -9D, -3D, 10D, 9D), (2L, 99D, -5D, NULL, 4D, NULL)"
    second = "(1L, 2D, -2D, -4D, 10D, 5D)"
    payments_df = make_input_stream(
        spark,
        tmp_path,
        "installment_payments",
        f"VALUES {first} {alias}",
        f"VALUES {second} {alias}",
    )
    features_df = track_payment_features(payments_df, JobOutput(spark, "payments"))
    assert sorted(features_df.collect()) == [
        (1, 2, 2, 6, 3, 14, 8),
        (2, 1, 0, 0, 0, 0, None),
    ]


def test_application_scores_match_expected_values(spark, tmp_path):
    alias = "t(sk_id_curr, code_gender, ext_source_1, ext_source_2, ext_source_3)"
    batches = (
        "(1L, 'F', 1D, 0.5D, 0D), (2L, 'XNA', 1D, 1D, 1D)",
        "(3L, 'M', double('NaN'), 1D, 1D)",
    )
    applications_df = make_input_stream(
        spark, tmp_path, "applications", *(f"VALUES {rows} {alias}" for rows in batches)
    )
    payments_df = spark.sql(
        "VALUES (1L, 2D), (1L, 6D), (1L, NULL), (9L, 1D) t(sk_id_curr, amt_payment)"
    )
    scores_df = score_arriving_applications(
        applications_df, payments_df, JobOutput(spark, "scores")
    )
    assert sorted(scores_df.collect()) == [(1, 0.75, 3, 4), (3, None, None, None)]


def test_hourly_traffic_includes_late_arriving_trip(spark, tmp_path):
    alias = "t(pickup_datetime, trip_duration, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude)"
    trips = ("01 07:10", 100), ("09 07:00", 50), ("01 07:50", 400)
    queries = (
        f"VALUES (timestamp_ntz'2016-01-{time}', {seconds}L, 0D, 0D, 1D, 0D) {alias}"
        for time, seconds in trips
    )
    trips_df = make_input_stream(spark, tmp_path, "trips", *queries)
    first_hour, _ = sorted(
        track_hourly_traffic(trips_df, JobOutput(spark, "traffic")).collect()
    )
    distance_m = 6_371_000 * math.pi / 180
    assert first_hour[-4:] == pytest.approx(
        (2, distance_m * (1 / 100 + 1 / 400) / 2, math.log(101 * 401) / 2, False)
    )
