"""Format conversations for supervised fine-tuning as token ids with special tokens and a loss mask."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from clickweir.functions.numbers import floor_div
from clickweir.llm.batches import Batches, map_batches
from clickweir.llm.chat_template import ChatCodec, ChatTemplate
from clickweir.llm.corpus import text_or_empty
from clickweir.llm.tokenizing import BYTE_BPE, BYTE_BPE_PATTERN, ID, read_vocabulary
from clickweir.schemas import BIGINT, BINARY, TEXT, build_schema

TURNS_PER_ROW = 1024

_FORMATTED_SCHEMA = build_schema(
    conv_id=BIGINT, section=BIGINT, part=BIGINT, ids=BINARY, loss_mask=BINARY, text=TEXT
)
_TURN_SCHEMA = build_schema(role=TEXT, text=TEXT, trained=TEXT)
_READ_BACK_SCHEMA = build_schema(
    conv_id=BIGINT,
    section=BIGINT,
    part=BIGINT,
    chars=BIGINT,
    turns=ArrayType(_TURN_SCHEMA),
)
_DIGEST_SCHEMA = build_schema(
    conv_id=BIGINT,
    n_turns=BIGINT,
    turns_sha256=TEXT,
    loss_chars=BIGINT,
    loss_sha256=TEXT,
    formatted_chars=BIGINT,
)
_ROWS_PER_BATCH = 128


class ChatFormatter:
    """Formats conversations using a chat template and a BPE rank file, and parses the output back into turns."""

    def __init__(
        self,
        template: ChatTemplate | None = None,
        ranks: str = BYTE_BPE,
        pattern: str = BYTE_BPE_PATTERN,
    ):
        self._codec_arguments = (
            template or ChatTemplate(),
            read_vocabulary(ranks),
            pattern,
        )

    def format(self, turns: DataFrame, turns_per_row: int = TURNS_PER_ROW) -> DataFrame:
        """Return each conversation's token `ids` (uint32), `loss_mask` (one byte per token) and formatted `text`.

        Each conversation produces one row unless it is very long. To limit skew, each `section` of
        `turns_per_row` turn numbers is formatted independently. A section with more than `turns_per_row` rows
        is split into `part`s. Concatenating rows by section and part reconstructs the conversation.

        A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text,
        and duplicate rows are kept as separate turns. Null `conv_id`s form one conversation. Long texts are
        not truncated. Other columns are ignored. Empty input returns no rows.
        """

        def format_sections(batches: Batches) -> Iterator[tuple]:
            codec = ChatCodec(*self._codec_arguments)
            for section_key, rows in groupby(
                _rows(batches), itemgetter("conv_id", "section")
            ):
                for part, part_turns in enumerate(
                    batched(map(itemgetter("role", "text"), rows), turns_per_row)
                ):
                    ids, mask = codec.assemble(part_turns)
                    yield *section_key, part, ids.tobytes(), mask.tobytes(), codec.render(
                        ids
                    )

        sections_df = turns.select(
            F.col("conv_id").cast("bigint"),
            F.coalesce(
                floor_div(F.col("turn").cast("bigint"), turns_per_row), F.lit(2**63 - 1)
            ).alias("section"),
            "turn",
            F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        sort_keys = ("conv_id", "section", F.asc_nulls_last("turn"), "role", "text")
        sorted_df = sections_df.repartition("conv_id", "section").sortWithinPartitions(
            *sort_keys
        )
        return map_batches(
            sorted_df,
            lambda batches: _to_record_batches(
                format_sections(batches), _FORMATTED_SCHEMA
            ),
            _FORMATTED_SCHEMA,
        )

    def read_back(self, formatted_df: DataFrame) -> DataFrame:
        """Reconstruct each row's `turns` from its token ids and loss mask alone, and report its text length as `chars`.

        Each turn contains `role`, `text` and `trained`, the portion of the text included in the loss.
        """

        def parse_rows(batches: Batches) -> Iterator[tuple]:
            codec = ChatCodec(*self._codec_arguments)
            for *passthrough, ids, mask in map(dict.values, _rows(batches)):
                yield *passthrough, list(
                    codec.parse(np.frombuffer(ids, ID), np.frombuffer(mask, np.uint8))
                )

        encoded_df = formatted_df.selectExpr(
            "conv_id", "section", "part", "length(text) AS chars", "ids", "loss_mask"
        )
        return map_batches(
            encoded_df,
            lambda batches: _to_record_batches(parse_rows(batches), _READ_BACK_SCHEMA),
            _READ_BACK_SCHEMA,
        )


def compute_conversation_digests(parsed_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests of `ChatFormatter.read_back` output to verify that formatting is lossless.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline. `loss_sha256`
    hashes the `loss_chars` code points included in the loss. `formatted_chars` is the formatted text length.
    SHA-256 is sequential, so each conversation's rows stream through a single task that only hashes them.
    """

    def hash_conversations(batches: Batches) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for row in rows:
                turns_hash.update(row["transcript"].encode())
                loss_hash.update(row["trained"].encode())
                n_turns += row["n_turns"]
                loss_chars += len(row["trained"])
                formatted_chars += row["chars"]
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    transcripts_df = parsed_df.selectExpr(
        "* EXCEPT (turns)",
        "size(turns) AS n_turns",
        r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '') AS transcript",
        "array_join(turns.trained, '') AS trained",
    )
    sorted_df = transcripts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_batches(
        sorted_df,
        lambda batches: _to_record_batches(hash_conversations(batches), _DIGEST_SCHEMA),
        _DIGEST_SCHEMA,
    )


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def _to_record_batches(rows: Iterable[tuple], schema: StructType) -> Batches:
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(zip(*batch_rows, strict=True)), schema=to_arrow_schema(schema)
        )
