"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory,
from which it reads labels and benchmarks. Every stage except the last is a filter that returns the
retained rows unchanged.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newstide.llm.decontamination import drop_contaminated
from newstide.llm.language import filter_by_language
from newstide.llm.near_duplicates import drop_near_duplicates
from newstide.llm.packing import pack_pieces
from newstide.llm.queries import (
    SEQUENCE_TOKENS,
    build_document_pieces,
    build_language_model,
    read_corpus_table,
    build_toxicity_model,
)
from newstide.llm.toxicity import drop_toxic
from newstide.session import build_session
from newstide.storage.workspace import materialize, temporary_workspace


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or no detected language for half their words."""
    return filter_by_language(docs, build_language_model(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or with different names and numbers."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its sequence position and token IDs.

    Null text is treated as empty.
    """
    packed = pack_pieces(build_document_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared workspace."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "--tables", required=True, help="folder that holds the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder to write; it must not exist"
    )
    args = parser.parse_args(argv)
    spark = build_session("newstide corpus pipeline")
    with temporary_workspace(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
