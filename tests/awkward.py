"""A small synthetic test dataset of edge cases: ties, boundary values, duplicates and malformed text."""

import random
from datetime import timedelta

from clickweir.sources.datasets import TABLE_SCHEMAS, table_path
from tests.support import DAY, HOUR, MINUTE, at, write_parquet

MARCH_1 = 1677628800000
BEST_SELLER = "Quorvane,Everyday Oat Drink 1 l"
CATALOG_PRODUCTS = [
    BEST_SELLER,
    'A,"x, ""y"""',
    "A,b,c",
    "no comma",
    ",nameless",
    'B,"',
    'B,""',
    '"q"',
    " A,b",
]
CATALOG_PRODUCTS += ["é,1", "😀,1", "～,1"]
PRODUCTS = [
    *CATALOG_PRODUCTS,
    *[BEST_SELLER] * 7,
    "é,1",
    "a,b,c",
    "A,b,c\n",
    "A,b,c\n\n",
    "A,b,c\r",
    "x\ty",
    "",
    None,
]
VISITORS = [
    *(f"Visitor-{number}" for number in range(12)),
    *["Visitor-0"] * 6,
    "visitor-1",
    "Page-3",
    "",
    None,
]
PAGES = [
    *(f"Page-{number}" for number in range(9)),
    "Page-0",
    "Page-0",
    "Visitor-2",
    "",
    None,
]
REFERRERS = ["Internal"] * 5 + [
    "Mail",
    "Mail",
    "Search",
    "internal",
    "Unlisted",
    "",
    None,
]
ACTIONS = (
    ["page_view"] * 6 + ["add_to_cart"] * 3 + ["purchase"] * 2 + ["Purchase", "", None]
)
ERASED_VISITORS = [
    "Visitor-0",
    "Visitor-2",
    "Visitor-2",
    "Visitor-99",
    "visitor-3",
    "Page-3",
    "",
    None,
]
JITTER_MS = [0, 0, 0, 1, -1, 4000, 4001]
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    " 5",
    "5 ",
    "5.0",
    "1e3",
    "+",
    "-",
    "٣",
    "9223372036854775808",
    "﻿5",
]
PARTITIONS = [
    ("weblogs-text", 0),
    ("weblogs-text", 1),
    ("weblogs-app", 0),
    ("007", 3),
    ("a/b=c %41+:", 0),
    ("", 2),
]


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    tables = {
        "weblog_messages": _generate_messages(rng),
        "stored_activity": _generate_activity(rng),
        "site_hits": _generate_hits(rng),
        "weblog_files": _files(rng),
        "product_lines": list(
            enumerate([*CATALOG_PRODUCTS, "", BEST_SELLER, "Unsold,thing"])
        ),
        "referrer_lines": list(
            enumerate(["Mail", "", "Internal", "Search", "Mail", "Unused"])
        ),
        "stream_activity_by_product": _generate_view_rows(rng, 3),
        "batch_activity_by_product": _generate_view_rows(rng, 3),
        "batch_visitors_by_product": _generate_view_rows(rng, 1),
        "state_snapshots": _generate_snapshots(rng),
        "erasure_requests": [
            (number, visitor, at(MARCH_1))
            for number, visitor in enumerate(ERASED_VISITORS)
        ]
        * 2,
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(table_path(data_dir, name), rows, TABLE_SCHEMAS[name])
    return str(data_dir)


def _with_duplicates(rng, rows):
    return (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 3)
    )


def _hour(rng):
    return rng.choice(
        [
            0,
            -HOUR,
            *(
                MARCH_1 + hours * HOUR
                for hours in (-72, -30, -29, -7, -6, 0, 0, 1, 2, 6, 720)
            ),
        ]
    )


def _fields(rng):
    return [
        rng.choice(values)
        for values in (REFERRERS, ACTIONS, PAGES, VISITORS, PAGES, PRODUCTS)
    ]


def _generate_log_line(rng, ms):
    timestamp = rng.choice(
        [str(ms)] * 30
        + [f"+{ms}", f"000{ms}", "0", "-1", "-3600001", *INVALID_TIMESTAMPS]
    )
    fields = [timestamp, *(value or "" for value in _fields(rng))]
    fields = rng.choice([fields] * 12 + [fields[:6], [*fields, "more"], fields[:1], []])
    return "\t".join(fields) + rng.choice(
        ["\n"] * 8 + ["", "\r\n", "\r", "\t", "\t\t", "\t\n"]
    )


def _generate_messages(rng):
    rows = []
    for topic, partition in [*PARTITIONS[1:], ("weblogs-text", 8)]:
        arrival_times = [
            MARCH_1 + rng.choice([0, 1, 3, 5, 6, 9, 11]) * HOUR + rng.choice(JITTER_MS)
            for _ in range(90)
        ]
        for offset, arrival_ms in enumerate(sorted(arrival_times), start=90):
            delay_ms = rng.choice(
                [0, 0, 4000, HOUR, 2 * HOUR, 3 * HOUR, 6 * HOUR]
            ) + rng.choice(JITTER_MS)
            line = (
                None
                if rng.random() < 0.02
                else _generate_log_line(rng, arrival_ms - delay_ms)
            )
            arrived_at = at(arrival_ms) + timedelta(
                microseconds=rng.choice([0, 0, 0, 1, 999])
            )
            rows.append((topic, partition, offset, arrived_at, line))
    return _with_duplicates(rng, rows)


def _generate_activity(rng):
    rows = []
    for topic, partition in PARTITIONS:
        for _ in range(30):
            start_offset = rng.randrange(20, 105)
            offset_range = (
                str(start_offset),
                str(start_offset + rng.choice([-1, 0, 1, 2, 3, 5, 8])),
            )
            if topic == "007" or rng.random() < 0.1:
                offset_range = (offset_range[0], rng.choice(INVALID_TIMESTAMPS))
            for _ in range(rng.randint(1, 8)):
                referrer, action, prev_page, visitor, page, product = _fields(rng)
                rows.append(
                    (
                        _hour(rng),
                        referrer,
                        action,
                        prev_page,
                        page,
                        visitor,
                        product,
                        topic,
                        partition,
                        *offset_range,
                    )
                )
    return _with_duplicates(rng, rows)


def _generate_hits(rng):
    def generate_timestamp():
        base_ms = (
            MARCH_1
            - rng.choice([0, 0, 1, 3, 7]) * DAY
            + rng.randrange(38, 48) * 30 * MINUTE
        )
        return rng.choice(
            [base_ms + rng.choice(JITTER_MS)] * 40
            + [0, -1, -HOUR - 1, base_ms // 1000, base_ms * 1000]
        )

    rows = [(generate_timestamp(), *_fields(rng)) for _ in range(900)]
    for visitor, hit_count, interval_ms in [
        ("just too slow", 31, 2069),
        ("just fast", 30, 2068),
        ("at once", 30, 0),
        ("idle", 100, HOUR),
    ]:
        rows += [
            (
                MARCH_1 - 31_000 + n * interval_ms,
                "Mail",
                "page_view",
                "",
                visitor,
                "Page-1",
                "A,b,c",
            )
            for n in range(hit_count)
        ]
    ids = rng.sample(range(-50, 5000), len(rows))
    return _with_duplicates(
        rng, [(hit_id, *row) for hit_id, row in zip(ids, rows, strict=True)]
    )


def _files(rng):
    bodies = [
        "".join(
            _generate_log_line(rng, _hour(rng) + 5) for _ in range(rng.randrange(25))
        )
        for _ in range(20)
    ]
    return [
        (f"log {number}.tsv", at(MARCH_1), body)
        for number, body in enumerate(["", *bodies])
    ]


def _generate_keys(rng, count):
    return sorted({(rng.choice(PRODUCTS) or "", _hour(rng)) for _ in range(count)})


def _generate_view_rows(rng, num_metrics):
    return [
        (*key, *(rng.choice([None, 0, 1, 1, 1, 5]) for _ in range(num_metrics)))
        for key in _generate_keys(rng, 300)
    ]


def _generate_snapshots(rng):
    batch_times = [
        at(MARCH_1 + ms)
        for ms in (0, 1, 3999, 4000, 8000, 28_000, 32_000, 32_001, 4_096_000)
    ] + [at(-4001)]
    rows = [
        (batch_time, *key, *(rng.randrange(9) for _ in range(3)))
        for key in _generate_keys(rng, 40)
        for batch_time in rng.sample(batch_times, 4)
    ]
    return _with_duplicates(rng, rows)
