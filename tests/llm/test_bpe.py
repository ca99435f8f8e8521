import random
import string
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweir.llm import tokenizing
from clickweir.llm.bpe import (
    ByteCodec,
    bpe_round_trip,
    decode_documents,
    encode_documents,
)
from clickweir.llm.tokenizing import (
    BYTE_BPE,
    BYTE_BPE_PATTERN,
    parse_ranks,
    read_vocabulary,
)
from clickweir.runtime import create_literal_df
from clickweir.schemas import BIGINT, BINARY, build_schema
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    serialize_token_ids,
    generate_text,
    saved,
)
from tests.support import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("vocabularies")


def load_reference_encoder(name=BYTE_BPE):
    ranks = parse_ranks(read_vocabulary(name))
    return tiktoken.Encoding(
        name, pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def assert_like_the_library():
    codec = ByteCodec(read_vocabulary(BYTE_BPE))
    encode = load_reference_encoder()

    def assert_matches_tiktoken(*texts):
        encoded = codec.encode(pa.array(texts, pa.string()), BYTE_BPE_PATTERN)
        assert encoded.to_pylist() == [
            serialize_token_ids(encode(text)) for text in texts
        ]
        assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]

    return assert_matches_tiktoken


def test_documents_match_tiktoken_and_round_trip(spark, corpus_dir):
    encode, expected = load_reference_encoder(), []
    for doc_id, text in saved(corpus_dir, "documents", "doc_id, coalesce(text, '')"):
        ids = encode(text)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(serialize_token_ids(ids)).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    result = bpe_round_trip(spark, corpus_dir)
    assert collect_sorted_rows(result) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(result)


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.text() | st.text("ab ='s\n", max_size=300), max_size=5))
def test_arbitrary_text_matches_tiktoken(assert_like_the_library, texts):
    assert_like_the_library(*texts)


def test_identical_pairs_merge_left_to_right(assert_like_the_library):
    assert_like_the_library(
        *(character * count for character in "a.0 " for count in range(1, 140))
    )


def test_pretokenization_matches_tiktoken_across_unicode_versions(
    assert_like_the_library,
):
    letters_and_digits = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The apostrophe is split from the "s" unless it follows a letter or digit.
    assert_like_the_library(
        "plain", "".join(f"{character}'s" for character in letters_and_digits), ""
    )


def test_vocabulary_words_encode_to_their_own_token(assert_like_the_library):
    assert_like_the_library(
        *(
            token.decode(errors="ignore")
            for token in parse_ranks(read_vocabulary(BYTE_BPE))
        )
    )


def test_very_long_words(assert_like_the_library):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=50_000))
    text_without_spaces = generate_text(0, 2000).replace(" ", "")
    assert_like_the_library(
        "x" + "a" * 100_001,
        letters,
        "=" + "-" * 9_999,
        text_without_spaces,
        "語" * 5000,
    )


def test_encoding_is_correct_after_cache_eviction(assert_like_the_library, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 0)
    for seed in range(3):
        assert_like_the_library(generate_text(seed))


def test_separate_encode_and_decode_with_custom_vocabulary(spark):
    vocab_name = "byte_bpe_multi_50k.tiktoken"
    encode = load_reference_encoder(vocab_name)
    expected = [
        (doc_id, serialize_token_ids(encode(text or "")), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        decode_documents(
            encode_documents(documents(spark, EDGE_CASE_ROWS), vocab_name), vocab_name
        )
    ) == sort_rows(expected)


def test_null_ids_decode_to_empty_and_unknown_ids_to_null(spark):
    rows = [
        (1, None),
        (2, serialize_token_ids([64, 10**6])),
        (3, serialize_token_ids([64])),
    ]
    encoded = create_literal_df(spark, rows, build_schema(doc_id=BIGINT, ids=BINARY))
    assert collect_sorted_rows(decode_documents(encoded), "doc_id", "content") == [
        (1, b""),
        (2, None),
        (3, b"a"),
    ]
