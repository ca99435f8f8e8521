"""Encode and parse the weblog wire format: epoch milliseconds and six string fields, tab-delimited.

Trailing tabs are not treated as delimiters. A message retains its trailing line feed, which prevents
the preceding tabs from being trimmed, so a message can have an empty product field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.clock import hour_of
from clickweir.functions.hits import INTERNAL
from clickweir.functions.numbers import to_int64
from clickweir.schemas import HIT_FIELDS

FIELD_COUNT = 1 + len(HIT_FIELDS)
VISITOR_PREFIX = "Visitor-"
PAGE_PREFIX = "Page-"
LINE_END = r"\r\n|\r|\n"

# Field order used by legacy consumers, which swapped `visitor` and `page`.
LEGACY_FIELDS = ("referrer", "action", "prev_page", "page", "visitor", "product")


def encode_line() -> Column:
    """Encode a hit as a log line that always splits back into seven fields."""
    fields = {name: F.col(name) for name in HIT_FIELDS}
    fields["prev_page"] = F.when(F.col("referrer") == INTERNAL, F.col("prev_page"))
    line = F.concat_ws(
        "\t", F.col("ts_ms").cast("string"), *map(_as_field, fields.values())
    )
    return F.concat(line, F.lit("\n")).alias("line")


def _as_field(text: Column) -> Column:
    for delimiter in "\t\r\n":
        text = F.replace(text, F.lit(delimiter), F.lit(" "))
    return F.coalesce(text, F.lit(""))


def without_line_feed(text: Column) -> Column:
    """Strip a single trailing line feed, if present."""
    return F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(text)


def parse_lines(lines_df: DataFrame, fields: Sequence[str] = HIT_FIELDS) -> DataFrame:
    """Replace the `line` column with `ts_ms`, `timestamp_hour` and the parsed hit fields, dropping invalid lines."""
    field_cols = {
        name: F.get("_fields", index) for index, name in enumerate(fields, start=1)
    }
    field_cols["product"] = without_line_feed(field_cols["product"])
    return (
        _split_fields(lines_df)
        .filter((F.size("_fields") == FIELD_COUNT) & F.col("ts_ms").isNotNull())
        .withColumns({"timestamp_hour": hour_of(F.col("ts_ms")), **field_cols})
        .drop("line", "_fields")
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rows that `parse_lines` drops, with `field_count` and `reason` columns."""
    return with_rejection_reason(lines_df).filter(F.col("reason").isNotNull())


def with_rejection_reason(lines_df: DataFrame) -> DataFrame:
    """Add `field_count` and rejection `reason` columns. The reason is null for valid lines."""
    field_count = F.array_size("_fields")
    reason = (
        F.when(F.col("line").isNull(), "null_line")
        .when(field_count < FIELD_COUNT, "too_few_fields")
        .when(field_count > FIELD_COUNT, "too_many_fields")
        .when(F.col("ts_ms").isNull(), "bad_timestamp")
    )
    return _split_fields(lines_df).select(
        *lines_df.columns, field_count.alias("field_count"), reason.alias("reason")
    )


def _split_fields(lines_df: DataFrame) -> DataFrame:
    # Trimming decodes the whole line and costs as much as splitting it, so only trim lines that end in a tab.
    line = F.col("line")
    fields = F.split(
        F.when(line.endswith("\t"), F.rtrim(line, F.lit("\t"))).otherwise(line), "\t"
    )
    return lines_df.withColumn("_fields", _evaluate_once(fields)).withColumn(
        "ts_ms", _evaluate_once(to_int64(F.get("_fields", 0)))
    )


def _evaluate_once(expression: Column) -> Column:
    """Wrap an expression in a generator so Spark does not inline it into every filter that references it."""
    return F.explode(F.array(expression))
