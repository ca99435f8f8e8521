"""Vocabulary loading and tokenization with a per-word cache."""

import base64
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickweir.llm.batches import lengths_to_offsets, pack_binary, unpack_binary

# Token ids are passed between operators as binary values of packed little-endian unsigned 32-bit integers.
ID = "<u4"
TEXT_BYTES_PER_STEP = 4 * 2**20

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern the byte-level vocabulary was trained with. Tokens never cross match boundaries.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_BYTES = 64 * 2**20
_CACHE_CHUNK_BYTES = 2**20
_CACHED = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_CALL = 128
_SEPARATOR = " ~ "
_SPACING_PROBE = " One two,  three\n\n4\t(five)\r\nsix\x0b.\x0cseven "


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file so its content can be shipped with tasks. Bare filenames resolve against `TOKENIZER_DIR`."""
    folder = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(folder, path).read_text(encoding="utf-8")


def parse_ranks(vocabulary: str) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. A token's rank is also its id."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, filter(None, vocabulary.splitlines()))
    }


class WordCache:
    """Caches token ids per word and calls `encode_words` only for cache misses. The cache is cleared when full."""

    def __init__(self, encode_words: Callable[[list[bytes]], Sequence[bytes]]):
        self._encode_words = encode_words
        self._known: list[pa.RecordBatch] = []

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """Return the token ids of each text, given as a list of words."""
        words = texts.flatten().cast(pa.binary()).dictionary_encode()
        ids, word_offsets = unpack_binary(
            self._ids_of(words.dictionary).cast(pa.large_binary()).take(words.indices),
            ID,
        )
        return pack_binary(
            ids, word_offsets[lengths_to_offsets(texts.value_lengths().to_numpy())]
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each word's token ids, encoding and caching any misses.

        The cache is scanned against the small set of input words, so it needs no hash table of its own.
        """
        cached = pa.Table.from_batches(self._known, _CACHED)
        hit_indices = pc.index_in(cached["word"], distinct_words)
        cached_ids = cached["ids"].filter(hit_indices.is_valid()).chunks
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        uncached_words = distinct_words.take(miss_indices)
        new_entries = pa.record_batch(
            [
                uncached_words,
                self._encode_words(uncached_words.to_numpy(False).tolist()),
            ],
            schema=_CACHED,
        )
        if cached.nbytes > _CACHE_BYTES:
            self._known.clear()
        if self._known and self._known[-1].nbytes < _CACHE_CHUNK_BYTES:
            self._known[-1] = pa.concat_batches([self._known[-1], new_entries])
        else:
            self._known.append(new_entries)
        return pa.concat_arrays([*cached_ids, new_entries["ids"]]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )


class TextEncoder:
    """Wraps a `tokenizers.Tokenizer` to encode without added special tokens, truncation or padding.

    If the tokenizer discards whitespace, a word's token ids do not depend on context, so they are cached.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ignores_whitespace = self._encode_text(_SPACING_PROBE) == b"".join(
            map(self._encode_text, _SPACING_PROBE.split())
        )
        self._separator = np.frombuffer(self._encode_text(_SEPARATOR), ID)
        self._cache = (
            WordCache(self._encode_words)
            if ignores_whitespace and len(self._separator) == 1
            else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offsets of the texts."""
        if self._cache:
            encoded = self._cache.encode(pc.ascii_split_whitespace(texts))
        else:
            encoded = pa.array(
                map(self._encode_text, texts.to_pylist()), pa.large_binary()
            )
        ids, offsets = unpack_binary(encoded, ID)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID,
        ).tobytes()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        return [
            ids
            for batch in batched(words, _WORDS_PER_CALL)
            for ids in self._encode_together(batch)
        ]

    def _encode_together(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words as one text to amortize per-call overhead, then split the result on the separator's id."""
        encoded = self._encode_text(_SEPARATOR.encode().join(words).decode())
        separator_offsets = (
            np.flatnonzero(np.frombuffer(encoded, ID) == self._separator) * 4
        )
        if len(separator_offsets) != len(words) - 1:
            return [self._encode_text(word.decode()) for word in words]
        return [
            encoded[start + 4 : end]
            for start, end in pairwise([-4, *separator_offsets.tolist(), len(encoded)])
        ]


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """Return the per-process encoder, so its word cache is reused across tasks."""
    return TextEncoder(vocabulary)


def largest_id(vocabulary: str) -> int:
    return max(Tokenizer.from_str(vocabulary).get_vocab().values())
