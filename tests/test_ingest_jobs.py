"""Tests for the ingest jobs, using small synthetic input files not written by Spark."""

import datetime
import zipfile

import numpy as np
import pytest

from foldsmith.models.zones import Zones
from foldsmith.plans.credit.ingest import PARENT_TABLES, ingest_credit_files
from foldsmith.plans.credit.score_files import reconcile_score_files
from foldsmith.plans.images import layout
from foldsmith.plans.images.quality import reconstruction_report
from foldsmith.plans.passengers.ingest import ingest_passenger_files
from foldsmith.plans.trips.geometry import load_trips, with_zones
from foldsmith.plans.trips.ingest import FILE_SCHEMAS, ingest_trip_files
from foldsmith.plans.trips.routes import attach_route_files
from foldsmith.plans.trips.traffic import traffic_statistics
from foldsmith.plans.variants.ingest import ingest_variant_files
from foldsmith.sources.outputs import JobOutput
from tests.support import (
    read_arrow_table,
    assert_tables_equal,
    read_pandas_df,
    read_json_report,
)


@pytest.fixture
def deliver(tmp_path):
    def write_input_files(files):
        for name, content in files.items():
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_bytes(content.encode())
        return str(tmp_path / "in")

    return write_input_files


def test_credit_ingest_writes_expected_tables(spark, tiny, tmp_path, deliver):
    applications = read_pandas_df(tiny, "applications").convert_dtypes()
    inputs = {
        name: read_pandas_df(tiny, name).convert_dtypes() for name in PARENT_TABLES
    }
    inputs["applications_train"] = applications.dropna(subset="target")
    inputs["applications_test"] = applications[applications.target.isna()].drop(
        columns="target"
    )
    input_dir = deliver(
        {f"{name}.csv": pdf.to_csv(index=False) for name, pdf in inputs.items()}
    )
    for _ in range(2):
        totals = ingest_credit_files(spark, input_dir, str(tmp_path)).toPandas()
    assert dict(zip(totals.table_name, totals.n_rows)) == {
        name: len(read_pandas_df(tiny, name)) for name in totals.table_name
    }
    assert_tables_equal(
        read_arrow_table(tmp_path / "ingest_credit_files", "applications"),
        read_arrow_table(tiny, "applications"),
    )


def test_ingested_trips_work_with_zone_route_and_traffic_steps(
    spark, tmp_path, deliver
):
    train_header, test_header = (
        ",".join(schema.names) for schema in FILE_SCHEMAS.values()
    )
    input_dir = deliver(
        {
            "trips_train.csv": f"{train_header}\na,1,2016-01-03 07:05:09,2016-01-03 07:06:09,2,-74,40,-74,41,Y,60\n",
            "trips_test.csv": f"{test_header}\nb,,2016-01-04 00:00:00,,-74,41,-74,41,y\n",
            "routes.csv": "id,via,total_distance,total_travel_time,number_of_steps\n"
            + 'a,"x, y",5.5,,3\n' * 2,
        }
    )
    ingested_df = ingest_trip_files(spark, input_dir, str(tmp_path))
    actual = ingested_df.sort("id").select("origin", "pickup_date", "store_and_fwd")
    assert actual.collect() == [
        ("train", datetime.date(2016, 1, 3), True),
        ("test", datetime.date(2016, 1, 4), False),
    ]

    trips_df = with_zones(
        load_trips(spark, str(tmp_path / "ingest_trip_files")),
        Zones(np.array([[40, -74], [41, -74]])),
    )
    trip_routes_df = attach_route_files(
        trips_df.select("id", "pickup_zone"), [f"{input_dir}/routes.csv"]
    )
    assert trip_routes_df.sort("id").collect() == [
        ("a", 0, True, 5.5, None, 3),
        ("b", 1, False, None, None, None),
    ]
    assert [
        row.speed_h for row in traffic_statistics(trips_df).collect()
    ] == pytest.approx([111_194.93 / 60] * 2)


def test_passenger_ingest_infers_and_reports_column_types(spark, tmp_path, deliver):
    common_header = "pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked"
    input_dir = deliver(
        {
            "passengers_train.csv": f'passenger_id,survived,{common_header}\n1,0,3,"Ay, Mr. ""Jo"" ",male,22,1,0,007,7.25,,S\n',
            "passengers_test.csv": f"passenger_id,{common_header}\n2,1,Ode,female,,0,0,12,80,B5,\n",
        }
    )
    assert ingest_passenger_files(spark, input_dir, str(tmp_path)).collect() == [
        (1, "train", 0, 3, 'Ay, Mr. "Jo" ', "male", 22.0, 1, 0, "007", 7.25, None, "S"),
        (2, "test", None, 1, "Ode", "female", None, 0, 0, "12", 80.0, "B5", None),
    ]
    assert (
        read_json_report(tmp_path / "ingest_passenger_files" / "column_types.json")[
            "train"
        ]["fare"]
        == "double"
    )


def test_variant_ingest_joins_text_within_each_split(spark, deliver):
    input_dir = deliver(
        {
            "train_variants.csv": "id,gene,variation,variant_class\n0,G1,,4\n1,G2,V2,5\n",
            "train_text.txt": "ID,Text\n0||first||text\n",
            "test_variants.csv": "id,gene,variation\n0,G3,V3\n",
            "test_text.txt": "ID,Text\n0||null\n",
        }
    )
    assert ingest_variant_files(spark, input_dir).sort("gene").collect() == [
        ("train", 0, "G1", None, 4, "first||text"),
        ("train", 1, "G2", "V2", 5, None),
        ("test", 0, "G3", "V3", None, None),
    ]


def test_reconciled_scores_are_partitioned_by_state(spark, tmp_path, deliver):
    input_dir = deliver({"a.csv": "SK_ID_CURR,TARGET\n3,0.3\n1,0.1\n"})
    expected = spark.createDataFrame([(1, 0), (2, 1)], "sk_id_curr long, target int")
    actual = reconcile_score_files(
        expected, {"a": f"{input_dir}/a.csv"}, JobOutput(spark, "job", str(tmp_path))
    )
    assert sorted(actual.collect()) == [
        (1, 0, 0.1, "complete"),
        (2, 1, None, "incomplete"),
        (3, None, 0.3, "unexpected"),
    ]
    assert (
        spark.read.parquet(
            str(tmp_path / "job" / "aligned.parquet" / "state=complete")
        ).count()
        == 1
    )


def test_manifest_check_flags_missing_and_truncated_photos(spark, deliver):
    header = "img_name,label,height,width\n"
    manifests = {"train": "a,1,1,1\nb,2,1,2\n", "val": "c,1,1,1\n", "test": ""}
    files = {
        f"{split}_manifest.csv": header + rows for split, rows in manifests.items()
    }
    report_df = layout.check_photo_manifests(
        spark, deliver(files | {"train_set/a": "\1\2\3", "train_set/b": "\1"})
    )
    states_df = report_df.sort("img_name").select("byte_sum", "state")
    assert states_df.collect() == [(6, "whole"), (1, "broken"), (None, "missing")]


def test_extracted_photos_are_listed_with_their_checksums(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "val.zip", "w") as archive:
        archive.writestr("val_set/a", bytes([255, 1]))
    assert layout.extract_photo_archives(spark, str(tmp_path)).collect() == [
        ("val_set/a", "a", 2, 256)
    ]


def test_reconstruction_report_weights_photos_equally(spark):
    rows = [("val", [0, 0, 0], [255.0] * 3), ("val", [255] * 12, [255.0] * 12)]
    photos_df = spark.createDataFrame(
        rows, "split string, pixels array<short>, rebuilt array<double>"
    )
    assert reconstruction_report(photos_df).first() == pytest.approx(
        ("val", 2, 0.5, -np.log(1e-7) / 2)
    )
