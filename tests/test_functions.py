"""Tests for the wire format, time arithmetic and ratios. Log lines are synthetic; some are intentionally malformed."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from clickweir.functions.clock import (
    batch_time_after,
    to_epoch_ms,
    hour_of,
    month_later,
    utc_date,
)
from clickweir.functions.hits import cart_score, register_cart_score, under_exposed
from clickweir.functions.numbers import floor_div, saturating_subtract, to_int64
from clickweir.functions.weblog import (
    LEGACY_FIELDS,
    encode_line,
    parse_lines,
    rejected_lines,
)
from clickweir.runtime import create_literal_df, settings
from clickweir.schemas import (
    BIGINT,
    COUNT_COLUMN_TYPES,
    DATE,
    HIT_FIELDS,
    INT,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tests.support import (
    HOUR,
    at,
    hit,
    create_hits_df,
    line,
    get_physical_plan,
    collect_sorted_rows,
)

LARGEST, LEAST = 2**63 - 1, -(2**63)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    def apply(column_fn, values, data_type):
        df = create_literal_df(
            spark, enumerate(values), build_schema(number=INT, value=data_type)
        )
        return [
            result
            for _, result in collect_sorted_rows(
                df, "number", column_fn(F.col("value"))
            )
        ]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply


def create_lines_df(spark, lines):
    return create_literal_df(
        spark, enumerate(lines), build_schema(number=INT, line=TEXT)
    )


def test_to_int64_accepts_only_ascii_integers_within_64_bit_range(evaluate):
    valid = {
        "0": 0,
        "+5": 5,
        "-007": -7,
        str(LARGEST): LARGEST,
        str(LEAST): LEAST,
        "0" * 30 + "1": 1,
    }
    invalid = [
        "",
        " 5",
        "5 ",
        "5\n",
        "5.0",
        "1e3",
        "+",
        "--1",
        "٣",
        str(LARGEST + 1),
        None,
    ]
    assert evaluate(to_int64, [*valid, *invalid], TEXT) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_floor_div_and_saturating_subtract_handle_full_int64_range(evaluate):
    values = [LEAST, -4001, -4000, -1, 0, 3999, LARGEST]
    assert evaluate(lambda value: floor_div(value, 4000), values, BIGINT) == [
        value // 4000 for value in values
    ]
    assert evaluate(
        lambda value: saturating_subtract(F.lit(5), value), [LEAST, 7, None], BIGINT
    ) == [LARGEST, -2, None]


def test_hours_are_truncated_toward_zero(evaluate):
    assert evaluate(hour_of, [-HOUR - 1, -1, 0, HOUR - 1, HOUR], BIGINT) == [
        -HOUR,
        0,
        0,
        0,
        HOUR,
    ]


def test_dates_are_utc(evaluate):
    assert evaluate(utc_date, [-1, 24 * HOUR - 1, LARGEST], BIGINT) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        None,
    ]
    assert (
        to_epoch_ms(datetime(1970, 1, 1, 1))
        == to_epoch_ms(datetime.fromisoformat("1970-01-01T03:00+02:00"))
        == HOUR
    )


def test_adding_a_month_preserves_month_end(evaluate):
    shifts = {
        "2023-02-28": "2023-03-31",
        "2024-02-28": "2024-03-28",
        "2023-01-30": "2023-02-28",
        "2023-12-15": "2024-01-15",
    }
    assert list(
        map(str, evaluate(month_later, map(date.fromisoformat, shifts), DATE))
    ) == list(shifts.values())


def test_message_on_batch_boundary_belongs_to_next_batch(evaluate):
    assert evaluate(batch_time_after, map(at, [-1, 0, 3999, 4000]), TIMESTAMP) == [
        at(0),
        at(4000),
        at(4000),
        at(8000),
    ]


def test_every_line_is_either_parsed_or_rejected_with_a_reason(spark):
    prefix = "1\ta\tb\t\tv\tp"
    expected_products = {
        f"{prefix}\tx\n": "x",
        f"{prefix}\t\n": "",
        f"{prefix}\tx\t\t": "x",
        f"{prefix}\tx\r\n": "x\r",
        f"{prefix}\tx\n\n": "x\n",
    }
    expected_rejections = {
        None: (None, "null_line"),
        "": (1, "too_few_fields"),
        "\t\t": (1, "too_few_fields"),
        f"{prefix}\t": (6, "too_few_fields"),
        f"{prefix}\tx\t\n": (8, "too_many_fields"),
        f" {prefix}\tx": (7, "bad_timestamp"),
    }
    lines_df = create_lines_df(spark, [*expected_products, *expected_rejections])
    assert collect_sorted_rows(parse_lines(lines_df), "number", "product") == list(
        enumerate(expected_products.values())
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            rejected_lines(lines_df), "number", "field_count", "reason"
        )
    ] == list(expected_rejections.values())


def test_parse_lines_matches_python_reference_on_random_input(spark):
    rng, lines, expected = random.Random(5), [], []
    tokens = [
        "",
        "",
        "7",
        "7",
        "-3600001",
        "+",
        " ",
        "\n",
        "\r",
        "\t",
        "\0",
        "é",
        "😀",
        '"',
        "\\",
        "9" * 19,
    ]
    for line_number in range(20_000):
        field_count = rng.choice([6, 7, 7, 8])
        lines.append(
            "\t".join("".join(rng.choices(tokens, k=2)) for _ in range(field_count))
        )
        ts_ms, *fields = lines[-1].rstrip("\t").split("\t")
        if (
            len(fields) == 6
            and re.fullmatch("[+-]?[0-9]+", ts_ms)
            and LEAST <= int(ts_ms) <= LARGEST
        ):
            expected.append(
                (line_number, int(ts_ms), *fields[:5], fields[5].removesuffix("\n"))
            )
    lines_df = create_lines_df(spark, lines)
    assert len(expected) > 500
    assert (
        collect_sorted_rows(parse_lines(lines_df), "number", "ts_ms", *HIT_FIELDS)
        == expected
    )
    assert rejected_lines(lines_df).count() == len(lines) - len(expected)


def test_legacy_field_order_swaps_visitor_and_page(spark):
    lines_df = create_lines_df(spark, [line()])
    assert collect_sorted_rows(parse_lines(lines_df), "visitor", "page") == [
        ("Visitor-1", "Page-1")
    ]
    assert collect_sorted_rows(
        parse_lines(lines_df, LEGACY_FIELDS), "visitor", "page"
    ) == [("Page-1", "Visitor-1")]


def test_line_is_split_only_once(spark):
    assert (
        get_physical_plan(
            parse_lines(create_lines_df(spark, [line()])).filter("action = 'purchase'")
        ).count("split(")
        == 1
    )


def test_encode_and_parse_round_trip(spark):
    hits = [
        hit(1, -5, move=("Page-2", "Page-3"), product='A,"b\tc\r\n"'),
        hit(
            2,
            7,
            action=None,
            visitor=None,
            product=None,
            referrer="Mail",
            move=("stale", None),
        ),
    ]
    assert collect_sorted_rows(
        parse_lines(create_hits_df(spark, hits).select(encode_line())),
        "ts_ms",
        *HIT_FIELDS,
    ) == [
        (-5, "Internal", "page_view", "Page-2", "Visitor-1", "Page-3", 'A,"b c  "'),
        (7, "Mail", "", "", "", "", ""),
    ]


def test_ratios_are_non_null_integers(spark):
    counts_df = create_literal_df(
        spark,
        [(0, 3, 0), (1, 3, 4), (2, 15, 7), (3, None, 2), (4, 1, None)],
        build_schema(**COUNT_COLUMN_TYPES),
    )
    register_cart_score(spark)
    sql_cart_score = F.expr("cart_score(page_view_count, add_to_cart_count)")
    ratios = collect_sorted_rows(
        counts_df, "purchase_count", cart_score(), sql_cart_score, under_exposed()
    )
    assert ratios == [
        (0, 0, 0, 0),
        (1, 0, 0, 4),
        (2, 2, 2, 3),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
    ]
