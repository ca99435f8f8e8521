"""Regex pre-tokenization for byte-level vocabularies.

Which characters match as letters or digits depends on the Unicode version. Rank files are used with
`tiktoken`, so characters newer than its Unicode tables must be treated as unassigned here too.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

_UNICODE_NONCHARACTER = chr(0xFFFF)


def split_texts(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Return all matches of `pattern` in each text. Texts must be non-null and the pattern must have no capture groups."""
    compiled = regex.compile(pattern)
    placeholders = _build_placeholder_table()

    def split_text(text: str, has_unsupported_chars: bool) -> list[str]:
        if not has_unsupported_chars:
            return compiled.findall(text)
        return [
            text[match.start() : match.end()]
            for match in compiled.finditer(text.translate(placeholders))
        ]

    unsupported_mask = pc.match_substring_regex(
        texts, f"[{_UNICODE_NONCHARACTER}{''.join(map(chr, placeholders))}]"
    )
    return pa.array(
        list(map(split_text, texts.to_pylist(), unsupported_mask.to_pylist())),
        pa.list_(pa.string()),
    )


@cache
def _build_placeholder_table() -> dict[int, str]:
    """Build a `str.translate` table that masks characters assigned in `regex` but unassigned in `tiktoken`."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    unsupported_chars = bytes(
        unassigned_encoding.encode_ordinary(regex.sub(r"\p{Cn}+", "", all_chars))
    ).decode()
    return dict.fromkeys(map(ord, unsupported_chars), _UNICODE_NONCHARACTER)
