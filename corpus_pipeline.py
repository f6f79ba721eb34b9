"""Build packed training sequences from a raw corpus: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`.

The pipeline drops documents in an unidentified language, then exact and near duplicates, then documents
that contain benchmark items. The remaining documents are tokenised and packed. Each stage takes the
Spark session, the output of the previous stage, and the data directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from foldsmith.llm import jobs
from foldsmith.llm.decontamination import drop_contaminated
from foldsmith.llm.exact_dedup import drop_exact_duplicates
from foldsmith.llm.jaccard import drop_near_duplicates
from foldsmith.llm.language import LanguageTrainer, drop_unidentified
from foldsmith.session import build_session
from foldsmith.workspace import new_checkpoint_path, write_once


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop the documents it cannot identify."""
    return drop_unidentified(docs, LanguageTrainer().fit(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, jobs.load_benchmark(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the placement of each chunk."""
    return jobs.placement_report(jobs.pack_for_training(docs))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to `<output_dir>/<stage>.parquet`.

    `output_dir` must be a new directory. It defaults to a path under the session's shared directory.
    """
    base_path = output_dir or new_checkpoint_path(spark, "corpus")
    df = jobs.load_documents(spark, sf_dir)
    for name, stage in STAGES:
        df = write_once(stage(spark, df, sf_dir), f"{base_path}/{name}.parquet")
    return df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of every stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir).show()


if __name__ == "__main__":
    main()
