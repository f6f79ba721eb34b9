"""CSV ingestion, loading and debug extracts for the seven credit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.operators.ordering import take_ordered
from foldsmith.operators.profiling import control_totals
from foldsmith.operators.reshaping import union_all, union_with_source
from foldsmith.plans.credit.applicants import KEY, LABEL
from foldsmith.plans.credit.bureau import LOAN_KEY
from foldsmith.session import map_concurrently
from foldsmith.sources.delimited import read_csv
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.schemas import SCHEMAS, drop_fields
from foldsmith.sources.tables import load_table, read_table

# Maps each child table to its parent table and join key.
PARENT_TABLES = {
    "bureau_loans": ("applications", KEY),
    "bureau_balances": ("bureau_loans", LOAN_KEY),
    "previous_applications": ("applications", KEY),
    "pos_balances": ("applications", KEY),
    "installment_payments": ("applications", KEY),
    "card_balances": ("applications", KEY),
}
CREDIT_TABLES = ["applications", *PARENT_TABLES]


def load_credit_tables(
    spark: SparkSession, data_dir: str, row_limit: int | None = None
) -> dict[str, DataFrame]:
    """Load all credit tables, keyed by name, optionally limited to the first `row_limit` rows of each."""

    def load(name: str) -> DataFrame:
        df = load_table(spark, data_dir, name)
        return df if row_limit is None else take_ordered(df, row_limit, df.count())

    return dict(zip(CREDIT_TABLES, map_concurrently(spark, load, CREDIT_TABLES)))


def ingest_credit_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Ingest CSV files into the seven typed tables and return control totals for every column.

    `data_dir` must contain `<table>.csv` for each child table, plus `applications_train.csv` and
    the unlabelled `applications_test.csv`. Setting `multiline` explicitly skips the scan that
    detects line breaks inside fields.
    """
    output = JobOutput(spark, "ingest_credit_files", output_dir)

    def ingest(name: str) -> DataFrame:
        schema = SCHEMAS[name]
        file_schemas = {name: schema}
        if name == "applications":
            file_schemas = {
                f"{name}_train": schema,
                f"{name}_test": drop_fields(schema, LABEL),
            }
        dfs = (
            read_csv(spark, f"{data_dir}/{file}.csv", file_schemas[file], multiline)
            for file in file_schemas
        )
        return control_totals(output.write_table(name, union_all(dfs)))

    totals = dict(zip(CREDIT_TABLES, map_concurrently(spark, ingest, CREDIT_TABLES)))
    return union_with_source(totals, "table_name").select(
        "table_name", "column_name", "n_rows", "n_filled", "total"
    )


def credit_debug_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_limit: int = 10_000,
) -> DataFrame:
    """Write a small, deterministic extract of the seven credit tables for development.

    Each table is limited independently, which can orphan child rows. Returns row and orphan counts per table.
    """
    output = JobOutput(spark, "credit_debug_extract", output_dir)

    def write_extract(name: str) -> tuple[int, DataFrame]:
        df = read_table(spark, data_dir, name)
        n_rows = df.count()
        return n_rows, output.write_table(name, take_ordered(df, row_limit, n_rows))

    extracts = dict(
        zip(CREDIT_TABLES, map_concurrently(spark, write_extract, CREDIT_TABLES))
    )
    summaries = []
    for name, (n_rows, extract_df) in extracts.items():
        first_column = extract_df.columns[0]
        orphan_count_expr = "0L"
        if name in PARENT_TABLES:
            parent, key = PARENT_TABLES[name]
            extract_df = extract_df.join(
                extracts[parent][1].select(key, F.lit(True).alias("has_parent")),
                key,
                "left",
            )
            orphan_count_expr = "count_if(has_parent IS NULL)"
        exprs = (
            f"'{name}'",
            f"{n_rows}L",
            "count(1)",
            f"max({first_column})",
            orphan_count_expr,
        )
        summaries.append(
            extract_df.selectExpr(*exprs).toDF(
                "table_name", "n_rows", "n_kept", "last_id", "n_orphans"
            )
        )
    return union_all(summaries)
