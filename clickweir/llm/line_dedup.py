"""Remove boilerplate by deduplicating lines shared by many documents, using only native Spark expressions."""

import string
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.corpus import (
    let,
    read_documents,
    updated_text_columns,
    row_key,
    store,
    text_or_empty,
    join_annotations,
)
from clickweir.llm.line_index import LineIndex
from clickweir.operators.joins import skew_join
from clickweir.runtime import release_materialized, create_temp_folder

MIN_CHARS = 20
MIN_DOCS = 3
NUM_BATCHES = 4

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the row `key`, `doc_id`, `line_no` and 128-bit `line_hash` of lines with at least `min_chars` characters.

    Lines are first normalised by trimming ASCII whitespace and lowercasing A-Z.
    """
    keyed_docs = docs.select(row_key().alias("key"), "text")
    lines = keyed_docs.select(
        "key", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = F.length("line") == F.octet_length("line")
    translated = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    line_hash = F.unhex(F.md5(F.when(is_ascii, F.lower("line")).otherwise(translated)))
    return lines.select("key", "key.doc_id", "line_no", line_hash.alias("line_hash"))


def find_lines_to_drop(
    lines: DataFrame, index: LineIndex, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Return the line numbers to remove, as `dropped`, for each affected row `key` in the output of `hash_lines`."""
    duplicates = skew_join(lines, index.common_lines(min_docs), ["line_hash"]).filter(
        "NOT doc_id <=> keeper"
    )
    return (
        duplicates.select("key", "line_no")
        .distinct()
        .groupBy("key")
        .agg(F.collect_list("line_no").alias("dropped"))
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _descending_batch_filters(lines: DataFrame, batches: int) -> list[Column]:
    """Build predicates that split the lines into `doc_id` ranges of roughly equal size, highest ids first."""
    doc_id = F.coalesce("doc_id", F.lit(-(2**63)))
    quantiles = (
        lines.agg(
            F.percentile_approx(doc_id, [i / batches for i in range(batches)], 1000)
        ).first()[0]
        or []
    )
    cumulative_filters = [
        F.lit(False),
        *(doc_id > bound for bound in sorted(set(quantiles[1:]), reverse=True)),
        F.lit(True),
    ]
    return [current & ~previous for previous, current in pairwise(cumulative_filters)]


def _find_common_lines(
    docs: DataFrame, min_chars: int, min_docs: int, batches: int
) -> DataFrame:
    """Build a new line index over the corpus and return the lines to drop.

    Batches are added in descending id order, so each line is retained in the highest `doc_id` containing it.
    """
    lines = store(hash_lines(docs, min_chars), "lines")
    index = LineIndex(
        docs.sparkSession, create_temp_folder(docs.sparkSession, "line-index").path
    )
    for batch_id, batch_filter in enumerate(_descending_batch_filters(lines, batches)):
        index.add(batch_id, lines.filter(batch_filter))
    lines_to_drop = store(find_lines_to_drop(lines, index, min_docs), "dropped-lines")
    release_materialized(lines)
    return lines_to_drop


def _text_without_lines(dropped_line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return let(_split_lines(), join_remaining_lines)


def remove_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = NUM_BATCHES,
    counts: bool = False,
) -> DataFrame:
    """Deduplicate lines found in at least `min_docs` documents, retaining each only in the highest `doc_id`.

    Text is split on line feeds, and lines shorter than `min_chars` code points are always retained.
    `n_chars` is updated to match the text. If `counts` is set, `n_lines` and `n_dropped` are added or replaced.

    Null or empty text counts as one empty line and is left unchanged. Rows sharing an id count as one
    document and are treated alike; null ids sort lowest. Long texts and lines are not truncated. Other
    columns pass through regardless of name. Empty input returns no rows. `batches` does not affect the result.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        n_dropped = F.when(
            annotation.isNotNull(), F.size(annotation["dropped"])
        ).otherwise(0)
        count_columns = (
            {
                "n_lines": F.size(_split_lines()).cast("bigint"),
                "n_dropped": n_dropped.cast("bigint"),
            }
            if counts
            else {}
        )
        return (
            updated_text_columns(
                docs, annotation.isNotNull(), _text_without_lines(annotation["dropped"])
            )
            | count_columns
        )

    return join_annotations(
        docs, _find_common_lines(docs, min_chars, min_docs, batches), build_columns
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts, and the SHA-256 digest of its cleaned text."""
    cleaned = remove_common_lines(read_documents(spark, data_dir), counts=True)
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


COMMON_LINE_REPORT_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
    SELECT doc, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM numbered
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM placed
), judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT [doc_id]) OVER holders >= 3
        AND doc_id IS DISTINCT FROM max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc, doc_id
"""
