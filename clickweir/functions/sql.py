"""DuckDB equivalents of the shared column expressions, used in the `*_SQL` reference queries."""

ACTION_COUNTS_SQL = """
    count(*) FILTER (action = 'purchase') AS purchase_count,
    count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
    count(*) FILTER (action = 'page_view') AS page_view_count"""


def int64_sql(expression: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({expression}, '[+-]?[0-9]+') THEN try_cast({expression} AS BIGINT) END"


def floor_sql(expression: str, step: int) -> str:
    """Return SQL that rounds an expression down to a multiple of `step`."""
    return f"({expression} - ({expression} % {step} + {step}) % {step})"


def utc_date_sql(ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"(DATE '1970-01-01' + ({floor_sql(ms, 86_400_000)} // 86400000)::INT)"


def parsed_lines_sql(relation: str) -> str:
    """Return a subquery that parses a relation's `line` column into fields and drops invalid lines."""
    return f"""(
    SELECT * EXCLUDE (line, f), ts_ms - ts_ms % 3600000 AS timestamp_hour, f[2] AS referrer, f[3] AS action,
           f[4] AS prev_page, f[5] AS visitor, f[6] AS page, regexp_replace(f[7], '\\n\\z', '') AS product
    FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS f, {int64_sql("f[1]")} AS ts_ms FROM {relation})
    WHERE len(f) = 7 AND ts_ms IS NOT NULL)"""


def hourly_counts_sql(relation: str) -> str:
    """Return SQL that counts actions per product and hour in an activity relation."""
    return f"SELECT product, timestamp_hour, {ACTION_COUNTS_SQL} FROM {relation} GROUP BY ALL"


VALID_MESSAGES_SQL = parsed_lines_sql("weblog_messages")

FILE_LINES_SQL = r"(SELECT unnest(regexp_split_to_array(body, '\r\n|\r|\n')) AS line FROM weblog_files)"

BATCH_TIME_SQL = (
    f"make_timestamp({floor_sql('epoch_us(arrived_at)', 4_000_000)} + 4000000)"
)

RESUME_OFFSETS_SQL = f"""(
    SELECT topic, log_partition, max({int64_sql("until_offset")}) AS resume_offset
    FROM stored_activity GROUP BY ALL)"""

PENDING_MESSAGES_SQL = f"""(
    SELECT m.* FROM weblog_messages m LEFT JOIN {RESUME_OFFSETS_SQL} USING (topic, log_partition)
    WHERE resume_offset IS NULL OR log_offset >= resume_offset)"""

BRAND_SQL = """
    CASE WHEN contains(product, ',') AND product IN (SELECT line FROM product_lines)
         THEN split_part(product, ',', 1) ELSE '(unknown)' END"""

CART_SCORE_SQL = "coalesce(add_to_cart_count // nullif(page_view_count, 0), 0) AS score"
