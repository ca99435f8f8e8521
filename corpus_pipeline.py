"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except
the last preserve the input columns, regardless of their names. Every stage processes text of any length without
truncation, treats null text as empty, and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickweir.llm.corpus import read_documents, store
from clickweir.llm.line_dedup import remove_common_lines
from clickweir.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_to_sequences,
    with_checksum,
)
from clickweir.llm.quality import drop_low_quality
from clickweir.llm.simhash import drop_near_duplicates
from clickweir.llm.suffix_dedup import remove_repeats
from clickweir.runtime import release_materialized, tracked_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null and empty ones.

    Duplicates are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least three documents, keeping them only in the one with the highest id.

    No rows are dropped. Rows with the same id count as one document, and null ids sort lowest.
    """
    return remove_common_lines(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Texts without words form one cluster. Null ids sort last, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all remaining repeated passages of at least 400 bytes, or at least 200 bytes and over 50 words.

    No rows are dropped, even if empty. Ids are ignored, so passages are also removed from identical rows.
    """
    return remove_repeats(docs, length=400, passage_words=51)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its pieces with their ids and positions in 2,048-token sequences.

    Empty text encodes to just the end-of-text token. Rows with null or duplicate ids are packed normally.
    """
    return with_checksum(assign_to_sequences(tokenize_into_pieces(docs)))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("suffix_array_dedup", dedup_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents.

    Each stage reads its input from Parquet in the shared directory. Once that input is written,
    all earlier intermediate tables are released.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with tracked_tables() as tables:
        for name, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir), name)
            release_materialized(*tables[:-1])
    return last_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new Parquet folder, which gets one row for each sequence"
    )
    args = parser.parse_args(argv)
    assemble_sequences(
        run(SparkSession.builder.getOrCreate(), args.data)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
