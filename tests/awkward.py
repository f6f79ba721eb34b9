"""Write copies of the test tables with edge cases: nulls, NaN, skewed keys and special characters."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from foldsmith.sources.schemas import SCHEMAS

NON_NULL_COLUMNS = {
    "sk_id_curr",
    "sk_id_prev",
    "sk_id_bureau",
    "months_balance",
    "id",
    "pickup_datetime",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
    "passenger_id",
    "name",
    "sex",
    "pclass",
    "sibsp",
    "parch",
    "split",
    "img_name",
    "vec_id",
}
# Synthetic values that exercise quoting, escaping, sorting and generated column names.
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "it's",
    "back\\slash\\",
    "line\nbreak",
    "cr\r\nlf",
    "tab\t",
    "`tick`",
    "${spark.app.name}",
    "nan",
    "NULL",
    "other",
    "Ünï",
    "\U0001f600",
    "～",
    "#hash",
    "007",
]
EDGE_CASE_FILE_NAMES = [
    "_first.rgb",
    ".hidden",
    "with space.rgb",
    "100%25.rgb",
    'é,"q".rgb',
    "data.gz",
    "a[1]*.rgb",
]
EDGE_CASE_PASSENGER_NAMES = [
    "Nocomma",
    "Lone, ",
    "Two, Mr. A, Dr. B",
    "Case, mr. X",
    "Dots, the Countess. of. Y",
    " Lead, Ms. Z ",
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows, rng = table.to_pylist(), random.Random(name)
        for row in rows:
            _inject_edge_case_values(row, table.schema, rng)
        EDGE_CASE_MUTATORS.get(name, _skew_applicant_key)(rows, rng)
        rng.shuffle(rows)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_path = target_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows[part::3], table.schema), part_path)


def write_null_filled_tables(source_dir: Path, target_dir: Path, n_rows: int) -> None:
    """Write the first `n_rows` rows of each table with all nullable columns set to null."""
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet").slice(0, n_rows)
        columns = [
            table[f.name] if f.name in NON_NULL_COLUMNS else pa.nulls(n_rows, f.type)
            for f in table.schema
        ]
        pq.write_table(
            pa.table(columns, names=table.column_names), target_dir / f"{name}.parquet"
        )


def _inject_edge_case_values(row, schema, dice):
    for field in schema:
        if field.name in NON_NULL_COLUMNS or dice.random() > 0.06:
            continue
        choices = [None]
        if pa.types.is_floating(field.type):
            choices += [math.nan, 0.0, -0.0]
        elif pa.types.is_string(field.type):
            choices.append(dice.choice(EDGE_CASE_STRINGS))
        row[field.name] = dice.choice(choices)


def _skew_applicant_key(rows, dice):
    for row in rows[::3]:
        row["sk_id_curr"] = rows[0]["sk_id_curr"]


def _add_application_edge_cases(rows, dice):
    for row in rows[::3]:
        days_birth = float(dice.randint(-12_000, -11_990))
        row.update(
            days_birth=days_birth,
            days_registration=days_birth + 7,
            days_id_publish=days_birth + 9,
            code_gender="F",
        )
        row.update(
            region_population_relative=0.01,
            organization_type="School",
            ext_source_2=0.5,
        )
    rows[1].update(dict.fromkeys(set(rows[1]) - NON_NULL_COLUMNS))
    rows[2].update(
        cnt_children=-1.0, own_car_age=80.0, flag_own_car="Y", amt_income_total=1e8
    )


def _skew_bureau_key(rows, dice):
    for row in rows[::3]:
        row["sk_id_bureau"] = rows[0]["sk_id_bureau"]


def _add_trip_edge_cases(rows, dice):
    for row in rows[::3]:
        row.update(pickup_latitude=40.7645, pickup_longitude=-73.9805)
        # This hour doesn't exist in New York: it falls in the daylight saving time gap.
        row["pickup_datetime"] = datetime.datetime(
            2016, 3, 13, 2, dice.randrange(60), 59, 999_999
        )
    for row in rows[::9]:
        row.update(dropoff_latitude=40.645, dropoff_longitude=-73.785)
    for row in rows[1:40:3]:
        row["trip_duration"] = dice.choice([-1, -5, 0])
    rows[2].update(
        pickup_latitude=10.0,
        pickup_longitude=179.9,
        dropoff_latitude=-0.0001,
        dropoff_longitude=-179.9,
    )


def _add_route_edge_cases(rows, dice):
    unique_rows = list({row["id"]: row for row in rows}.values())
    rows[:] = unique_rows + unique_rows[:50] + unique_rows[:1] * (len(unique_rows) // 2)


def _add_passenger_edge_cases(rows, dice):
    for row in rows[::3]:
        row.update(
            name=f"Crowd, Mr. {row['passenger_id']}",
            age=30.0,
            fare=8.05,
            pclass=3,
            sibsp=1,
            parch=0,
        )
    for row, name in zip(rows[1::3], EDGE_CASE_PASSENGER_NAMES + EDGE_CASE_STRINGS):
        row["name"] = name
    rows[2].update(sex="Female", pclass=7, age=-3.5, fare=-20.0)


def _variants(rows, dice):
    # Synthetic test data.
    texts = [
        "ID,Text",
        "a||b||",
        "||",
        "null",
        "THE of",
        " Mixed CASE mixed case_x 4² ",
        "one line",
    ]
    for row, text in zip(rows[::5], texts * 2):
        row["text"] = text


def _add_image_edge_cases(rows, dice):
    for row, name in zip(rows, EDGE_CASE_FILE_NAMES):
        row["img_name"] = name
    rows[10].update(pixels=[], height=0, width=5)
    rows[11].update(pixels=[9] * 12, height=-2, width=-2)
    rows[12].update(pixels=[0, 255, 7], height=1, width=1)
    rows[13].update(height=2**31 - 1, width=2**31 - 1)
    rows[14].update(split="val", label=251)


def _add_embedding_edge_cases(rows, dice):
    embeddings = [
        [1e30, -1e30, 0.0],
        [2.0, 2.0, 2.0, 2.0],
        [math.nan, 1.0],
        [None, 1.0],
        [math.inf, 1.0],
        [],
        [1.0],
    ]
    for row, embedding in zip(rows, embeddings):
        row.update(embedding=embedding, label=1)
    rows[10]["label"] = -1


EDGE_CASE_MUTATORS = {
    "applications": _add_application_edge_cases,
    "bureau_balances": _skew_bureau_key,
    "trips": _add_trip_edge_cases,
    "trip_routes": _add_route_edge_cases,
    "passengers": _add_passenger_edge_cases,
    "gene_variants": _variants,
    "dish_images": _add_image_edge_cases,
    "embeddings": _add_embedding_edge_cases,
}
