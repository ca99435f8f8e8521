"""Small test corpora. All texts are synthetic, and some are deliberate edge cases."""

import os
import random
import re
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from clickweir.llm.tokenizing import ID, WORD_BPE
from clickweir.runtime import create_literal_df
from clickweir.schemas import BIGINT, TEXT, build_schema
from tests.support import collect_sorted_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key found found_ ids line spans fingerprint block start length count rank part votes kept offset".split()

_SYLLABLES = "an er in on re th ou st é ü ly ing tion".split()


def generate_text(seed, num_words=60):
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    sentences = (
        " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4, 4])))
            for _ in range(10)
        )
        for _ in range(num_words // 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (
        5,
        "Ünïcode İ ΟΔΟΣ é ́x no break line \x1c\x00 日本語 🙂 it's <|endoftext|> ~ a~ 12345",
    ),
    (None, generate_text("no id")),
    (None, None),
    (6, generate_text("twice", 120)),
    (6, generate_text("twice", 120)),
    (7, generate_text("same id")),
    (7, generate_text("other text")),
    (-(2**63), generate_text("least id")),
    (
        2**63 - 1,
        "\n".join(generate_text(f"long {number}", 300) for number in range(100)),
    ),
]


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from `(doc_id, text)` rows, adding `n_chars` and `CONFLICTING_COLUMNS`."""
    schema = build_schema(
        doc_id=BIGINT,
        text=TEXT,
        n_chars=BIGINT,
        **dict.fromkeys(CONFLICTING_COLUMNS, TEXT),
    )
    full_rows = [
        (doc_id, text, None if text is None else len(text), *CONFLICTING_COLUMNS)
        for doc_id, text in rows
    ]
    return create_literal_df(spark, full_rows, schema).repartition(num_partitions)


def assert_same_columns(result, docs):
    assert result.columns == docs.columns
    assert set(collect_sorted_rows(result, *CONFLICTING_COLUMNS)) <= {
        tuple(CONFLICTING_COLUMNS)
    }
    assert result.filter("NOT n_chars <=> length(text)").isEmpty()


def saved(data_dir, table, columns="doc_id, text"):
    return (
        duckdb.connect()
        .execute(f"SELECT {columns} FROM '{data_dir}/{table}.parquet'")
        .fetchall()
    )


def sort_rows(rows):
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_reference_sql(df, sql, table, data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(sql)
    assert expected.columns == df.columns
    assert collect_sorted_rows(df) == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sort_rows(expected.fetchall())
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def load_reference_tokenizer(name=WORD_BPE):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids):
    return np.array(ids, ID).tobytes()


def checksum(ids):
    return zlib.crc32(serialize_token_ids(ids))
