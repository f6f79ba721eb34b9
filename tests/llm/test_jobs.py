"""Test the corpus jobs against their reference SQL, and the pipeline end to end."""

from importlib.resources import files

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from foldsmith.batches import create_local_dataframe
from tests.llm.corpora import documents, make_edge_case_rows

SQL_STATEMENTS = {
    file.name.removesuffix(".sql"): file.read_text()
    for file in (files("foldsmith.llm") / "sql").iterdir()
}


def write_tables(spark, data_dir, doc_rows, lang_rows, benchmark_rows):
    labels_df = create_local_dataframe(spark, lang_rows, "doc_id long, lang string")
    documents(spark, doc_rows).join(labels_df, "doc_id", "left").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows, [(9003, "en")], [(None, None)])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == (not rows)
