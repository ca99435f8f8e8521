"""Byte-level BPE encoding and decoding, implemented as DuckDB queries within each Spark partition."""

from collections.abc import Iterable
from functools import lru_cache, partial
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.batches import (
    Batches,
    split_batches_by_size,
    expand_ranges,
    map_batches,
    lengths_to_offsets,
    pack_binary,
    chunk_slices,
    unpack_binary,
)
from clickweir.llm.corpus import select_id_and_text, read_documents
from clickweir.llm.splitting import split_texts
from clickweir.llm.tokenizing import (
    BYTE_BPE,
    BYTE_BPE_PATTERN,
    ID,
    WordCache,
    parse_ranks,
    read_vocabulary,
)

# Each row holds one token of a word and the next token. Each iteration joins the rows to the merge table
# and merges the leftmost lowest-ranked pair in every word. A word is finished when no mergeable pair remains.
_MERGE_SQL = """
WITH RECURSIVE state(word, place, token, following, finished) AS (
    SELECT word, place, token, following, false FROM symbols
    UNION ALL (
        WITH best AS (
            SELECT word, min(merged::BIGINT << 32 | place) AS choice
            FROM state JOIN merges USING (token, following) GROUP BY word
        ), chosen AS (
            SELECT word, (choice >> 32)::INT AS merged, (choice & 4294967295)::INT AS pair FROM best
        )
        SELECT word, if(place > pair, place - 1, place), if(place = pair + 1, merged, token),
               if(place = pair - 1, merged, following), pair IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT finished AND place IS DISTINCT FROM pair
    )
)
SELECT word, token FROM state WHERE finished ORDER BY word, place
"""

# Blobs cannot be aggregated, so aggregate their escaped text instead. An unknown token id makes the result null.
_DECODE_SQL = """
SELECT if(count(*) = count(spelling), string_agg(spelling, '' ORDER BY place)::BLOB, NULL) AS content
FROM tokens LEFT JOIN spellings USING (token) GROUP BY text ORDER BY text
"""

_ENCODED_SCHEMA = "doc_id bigint, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, content binary"
_CHUNK_BYTES = 64
_BOUNDARY_TOKENS = 4
_ROWS_PER_QUERY = 2**18
_TEXT_BYTES_PER_STEP = 2 * 2**20


class ByteCodec:
    """BPE codec that keeps its merge and token lookup tables in a single-threaded, in-memory DuckDB database."""

    def __init__(self, vocabulary: str):
        ranks = parse_ranks(vocabulary)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._cache = WordCache(self._encode_words)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        merges = [
            {
                "token": ranks[token[:split]],
                "following": ranks[token[split:]],
                "merged": rank,
            }
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        schema = pa.schema(dict.fromkeys(["token", "following", "merged"], pa.int32()))
        self._query(
            "CREATE TABLE merges AS FROM pairs",
            pairs=pa.Table.from_pylist(merges, schema),
        )
        self._query(
            "CREATE TABLE spellings AS SELECT rank::UINTEGER AS token, content::TEXT AS spelling FROM ranks",
            ranks=pa.table({"content": list(ranks), "rank": list(ranks.values())}),
        )

    def encode(self, texts: pa.Array, pattern: str) -> pa.Array:
        """Encode texts as token ids, encoding each match of `pattern` independently."""
        return self._cache.encode(split_texts(texts, pattern))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode sequences of token ids to bytes."""
        ids, offsets = unpack_binary(encoded, ID)
        lengths = np.diff(offsets)
        decoded = [pa.array([b""])]
        for chunk in chunk_slices(lengths, _ROWS_PER_QUERY):
            chunk_ids = ids[offsets[chunk.start] : offsets[chunk.stop]]
            text_idx = np.repeat(
                np.arange(chunk.start, chunk.stop, dtype=np.int32), lengths[chunk]
            )
            tokens = pa.table(
                {
                    "text": text_idx,
                    "place": np.arange(len(chunk_ids), dtype=np.int32),
                    "token": chunk_ids,
                }
            )
            decoded += self._query(_DECODE_SQL, tokens=tokens)["content"].chunks
        return pa.concat_arrays(decoded).take(np.cumsum(lengths > 0) * (lengths > 0))

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table | None:
        for name, table in tables.items():
            self._database.register(name, table)
        result = self._database.sql(sql)
        return None if result is None else result.to_arrow_table()

    def _contract(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Apply BPE merges and return a mapping from each distinct word to its packed token ids."""
        words, encoded = list(dict.fromkeys(words)), []
        content, offsets = unpack_binary(pa.array(words, pa.large_binary()))
        for chunk in chunk_slices(np.diff(offsets), _ROWS_PER_QUERY):
            lengths = np.diff(offsets[chunk.start : chunk.stop + 1])
            token_ids = self._byte_ids[
                content[offsets[chunk.start] : offsets[chunk.stop]]
            ]
            positions = expand_ranges(0, lengths).astype(np.int32)
            symbols = pa.table(
                {
                    "word": np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
                    "place": positions,
                    "token": token_ids,
                    "following": np.roll(np.where(positions > 0, token_ids, -1), -1),
                }
            )
            result = self._query(_MERGE_SQL, symbols=symbols)
            counts = np.bincount(result["word"].to_numpy(), minlength=len(lengths))
            encoded += pack_binary(
                result["token"].to_numpy().astype(ID), lengths_to_offsets(counts)
            ).to_pylist()
        return dict(zip(words, encoded, strict=True))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words. Merging is quadratic in word length, so long words are encoded in chunks and recombined."""
        word_chunks = {
            word: _chunk_word(word) for word in words if len(word) > _CHUNK_BYTES
        }
        encodings = self._contract(
            chunk for word in words for chunk in word_chunks.get(word) or [word]
        )
        chunk_ids = {
            word: [_unpack_ids(encodings[chunk]) for chunk in chunks]
            for word, chunks in word_chunks.items()
        }
        boundaries = (
            boundary for chunks in chunk_ids.values() for boundary in pairwise(chunks)
        )
        encodings |= self._contract(
            self._spell(left[-_BOUNDARY_TOKENS:] + right[:_BOUNDARY_TOKENS])
            for left, right in boundaries
        )
        return [
            (
                self._join(chunk_ids[word], encodings)
                if word in word_chunks
                else encodings[word]
            )
            for word in words
        ]

    def _join(self, chunks: list[list[int]], encodings: dict[bytes, bytes]) -> bytes:
        """Combine the token ids of a word's chunks into the encoding of the whole word.

        A token sequence is the BPE encoding of a text if and only if each adjacent pair is the encoding of its own bytes.
        It is therefore enough to re-encode a window around each boundary, widening it until its outer tokens are unchanged.
        """
        ids = chunks[0]
        for chunk in chunks[1:]:
            radius = _BOUNDARY_TOKENS
            while True:
                old_ids = ids[-radius:] + chunk[:radius]
                if (boundary_bytes := self._spell(old_ids)) not in encodings:
                    encodings |= self._contract([boundary_bytes])
                new_ids = _unpack_ids(encodings[boundary_bytes])
                if (radius >= len(ids) or new_ids[0] == old_ids[0]) and (
                    radius >= len(chunk) or new_ids[-1] == old_ids[-1]
                ):
                    break
                radius *= 2
            ids[-radius:] = new_ids + chunk[radius:]
        return np.array(ids, ID).tobytes()

    def _spell(self, ids: list[int]) -> bytes:
        return b"".join(self._tokens[token_id] for token_id in ids)


def _chunk_word(word: bytes) -> list[bytes]:
    return [
        word[start : start + _CHUNK_BYTES]
        for start in range(0, len(word), _CHUNK_BYTES)
    ]


def _unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID).tolist()


@lru_cache(maxsize=1)
def _get_codec(vocabulary: str) -> ByteCodec:
    return ByteCodec(vocabulary)


def _encode(batches: Batches, vocabulary: str, pattern: str) -> Batches:
    for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_STEP):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": _get_codec(vocabulary).encode(batch["text"], pattern),
            }
        )


def _decode(batches: Batches, vocabulary: str) -> Batches:
    for batch in batches:
        yield batch.append_column(
            "content", _get_codec(vocabulary).decode(batch["ids"])
        )


def encode_documents(
    docs_df: DataFrame, ranks: str = BYTE_BPE, pattern: str = BYTE_BPE_PATTERN
) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, packed as little-endian unsigned 32-bit integers.

    No special tokens are used, and `pattern` must not contain capture groups. Null or empty text yields no tokens.
    Texts and words are never truncated, and ties between equally ranked pairs go to the leftmost pair.
    Rows are encoded independently without a shuffle, so null and duplicate `doc_id`s pass through. Other
    columns are ignored. Empty input returns no rows.
    """
    encode = partial(_encode, vocabulary=read_vocabulary(ranks), pattern=pattern)
    return map_batches(select_id_and_text(docs_df), encode, _ENCODED_SCHEMA)


def decode_documents(encoded_df: DataFrame, ranks: str = BYTE_BPE) -> DataFrame:
    """Return each row's `doc_id` and `ids`, with the decoded bytes as `content`.

    Null `ids` are treated as empty. `content` is null if any token id is out of vocabulary.
    """
    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_batches(
        ids_df, partial(_decode, vocabulary=read_vocabulary(ranks)), _DECODED_SCHEMA
    )


def encode_and_decode(
    docs_df: DataFrame, ranks: str = BYTE_BPE, pattern: str = BYTE_BPE_PATTERN
) -> DataFrame:
    """Fuse `encode_documents` and `decode_documents`, using one Python worker per task instead of two."""
    vocabulary = read_vocabulary(ranks)

    def run_round_trip(batches: Batches) -> Batches:
        return _decode(_encode(batches, vocabulary, pattern), vocabulary)

    return map_batches(select_id_and_text(docs_df), run_round_trip, _DECODED_SCHEMA)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    return encode_and_decode(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(content, 256) AS decoded_sha256",
    )
