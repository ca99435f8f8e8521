"""Chat templates for encoding conversation turns as token ids and decoding them."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import tiktoken

from clickweir.llm.batches import lengths_to_offsets
from clickweir.llm.tokenizing import ID, parse_ranks

# Opening and closing turn markers for the standard roles.
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# The tokenizer fails on extremely long runs. Where possible, split before a word's leading space to preserve token ids.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,50000}(?= \S|\Z)|.{1,50000}", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit each role's text. For unlisted roles, `other_role` delimits the role name and text.

    The loss applies to the text of `trained_roles`, and also to their closing marker if `train_on_end` is set.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls()):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if len(
            {self.other_role[0], *(opening for opening, _ in self.markers.values())}
        ) <= len(self.markers):
            raise ValueError("every role needs an opening string of its own")

    def controls(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(chain(*self.markers.values(), self.other_role)))


class Turn(NamedTuple):
    """A decoded turn. `trained` is the portion of its text included in the loss."""

    role: str
    text: str
    trained: str


class ChatCodec:
    """Applies a chat template using a byte-level vocabulary, reserving an id above the highest rank per control string.

    Content is encoded separately from the markers, so it never produces a reserved id. It is also escaped
    to keep the decoded text unambiguous: a backslash is inserted after the first character of any control
    string, including one that already has backslashes in that position.
    """

    def __init__(self, template: ChatTemplate, vocabulary: str, pattern: str):
        self._template = template
        self._encoding, self.reserved = _build_chat_encoding(
            vocabulary, pattern, template.controls()
        )
        self._first_reserved = min(self.reserved.values())
        self._roles = {
            self.reserved[opening]: role
            for role, (opening, _) in template.markers.items()
        }
        control_parts = [
            (re.escape(control[0]), re.escape(control[1:])) for control in self.reserved
        ]
        self._needs_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in control_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in control_parts)
        )

    def escape(self, text: str) -> str:
        return self._needs_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def assemble(
        self, turns: Sequence[tuple[str, str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode (role, text) pairs as token ids and a mask that is 1 where the loss applies."""
        segments, trained_segments = [], []
        for role, text in turns:
            *opening_markers, closing_marker = self._template.markers.get(
                role, self._template.other_role
            )
            segments.append([self.reserved[opening_markers[0]]])
            if role not in self._template.markers:
                segments += [self._encode(role), [self.reserved[opening_markers[1]]]]
            if role in self._template.trained_roles:
                trained_segments.append(len(segments))
            segments += [self._encode(text), [self.reserved[closing_marker]]]

        offsets = lengths_to_offsets(np.fromiter(map(len, segments), np.int64))
        trained_idx = np.array(trained_segments, np.int64)
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[trained_idx]] += 1
        mask_deltas[offsets[trained_idx + 1 + self._template.train_on_end]] -= 1
        return np.fromiter(chain.from_iterable(segments), ID), np.cumsum(
            mask_deltas[:-1]
        ).astype(np.uint8)

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to formatted text, keeping markers and escapes."""
        return self._encoding.decode(ids.tolist())

    def parse(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[Turn]:
        """Parse token ids and a loss mask into turns. This is the inverse of `assemble`."""
        spans = pairwise(np.flatnonzero(ids >= self._first_reserved).tolist())
        for start, end in spans:
            if (role := self._roles.get(int(ids[start]))) is None:
                role = self._decode(ids[start + 1 : end])
                start, end = next(spans)
            content_ids = ids[start + 1 : end]
            is_trained = mask[start + 1 : end] == 1
            yield Turn(
                role, self._decode(content_ids), self._decode(content_ids[is_trained])
            )
            next(spans, None)

    def _encode(self, text: str) -> list[int]:
        return list(
            chain.from_iterable(
                map(
                    self._encoding.encode_ordinary,
                    _TEXT_CHUNK_PATTERN.findall(self.escape(text)),
                )
            )
        )

    def _decode(self, ids: np.ndarray) -> str:
        return self.unescape(self.render(ids))


@lru_cache(maxsize=1)
def _build_chat_encoding(
    vocabulary: str, pattern: str, controls: tuple[str, ...]
) -> tuple[tiktoken.Encoding, dict[str, int]]:
    ranks = parse_ranks(vocabulary)
    special_tokens = {
        control: token_id
        for token_id, control in enumerate(controls, max(ranks.values()) + 1)
    }
    return (
        tiktoken.Encoding(
            "chat",
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        ),
        special_tokens,
    )
