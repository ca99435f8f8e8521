"""Corpus table schemas and shared helpers for document operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.runtime import materialize, settings
from clickweir.sources.datasets import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Parquet options for multi-megabyte rows. By default, the writer would buffer 100 of them.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a dataset using its schema in `CORPUS_SCHEMAS`."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a composite key of `doc_id` and text hash to distinguish documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs_df.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )


def store(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize a DataFrame whose size scales with the corpus text.

    Its shuffle files are deleted immediately, so a job only needs enough disk for its largest step.
    """
    with settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(
            df, label, options={"compression": "zstd", **(options or {})}
        )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark the build side of a shuffle hash join to avoid sorting texts. It scales with them, so it is never broadcast."""
    return df.hint("shuffle_hash")


def join_annotations(
    docs_df: DataFrame,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add or replace document columns by left-joining annotations that have at most one row per `key`.

    `build_columns` receives the matching row as a struct, which is null for unmatched documents.
    """
    temp_col = unique_column_name(docs_df, "found")
    joined_df = docs_df.join(
        hint_shuffle_hash(annotations_df.select(F.struct("*").alias(temp_col))),
        row_key() == F.col(temp_col)["key"],
        "left",
    )
    return joined_df.withColumns(build_columns(F.col(temp_col))).drop(temp_col)


def updated_text_columns(
    docs_df: DataFrame, is_changed: Column, new_text: Column
) -> dict[str, Column]:
    """Return expressions that update `text`, and `n_chars` if present, where `is_changed` is true."""
    columns = {"text": F.when(is_changed, new_text).otherwise(F.col("text"))}
    if "n_chars" in docs_df.columns:
        columns["n_chars"] = F.when(is_changed, F.length(new_text)).otherwise(
            F.col("n_chars")
        )
    return columns
