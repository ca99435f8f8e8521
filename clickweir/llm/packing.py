"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.batches import (
    Batches,
    split_batches_by_size,
    expand_ranges,
    map_batches,
    pack_binary,
)
from clickweir.llm.corpus import select_id_and_text, read_documents, store
from clickweir.llm.packing_plan import PackingPattern, plan_sequences
from clickweir.llm.tokenizing import (
    TEXT_BYTES_PER_STEP,
    WORD_BPE,
    read_vocabulary,
    text_encoder,
)
from clickweir.operators.ordering import with_prefix_sum
from clickweir.runtime import collect_bounded, create_literal_df
from clickweir.schemas import BIGINT, build_schema

SEQUENCE_CAPACITY = 2048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = build_schema(
    size=BIGINT,
    first_rank=BIGINT,
    end_rank=BIGINT,
    uses=BIGINT,
    first_sequence=BIGINT,
    first_offset=BIGINT,
)


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer: str = WORD_BPE,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of at most `capacity` tokens.

    The output has `doc_id`, a zero-based `piece` index, its `start` offset in the document, `length` and
    `ids` (little-endian uint32). Null or empty text yields one piece containing only `end_id`. Each input
    row is a separate document, including rows with null or duplicate ids. Long texts are not truncated.
    Empty input returns no rows. Other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", TEXT_BYTES_PER_STEP):
            ids, offsets = text_encoder(vocabulary).encode(batch["text"], end_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = expand_ranges(0, piece_counts)
            bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(bounds),
                    "ids": pack_binary(ids, bounds),
                }
            )

    return map_batches(select_id_and_text(docs), tokenize_and_split, _PIECE_SCHEMA)


def assign_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length`, replacing those columns if present.

    Sequences are numbered from 0 and filled contiguously from offset 0. The packing plan is built from the
    corpus-wide length histogram, which has at most `capacity` rows. Pieces of equal length are ranked in
    hash buckets to avoid skew from common lengths, and each rank maps to a slot in the plan.

    Ties in length are broken by row hash, and duplicate rows get separate slots. Empty input yields no
    sequences. A length that is null, 0 or above `capacity` is an error; `tokenize_into_pieces` never emits one.
    """
    spark = pieces.sparkSession
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    length_counts = dict(
        collect_bounded(pieces.groupBy("length").count(), capacity, "lengths")
    )
    slots = create_literal_df(
        spark, _generate_slots(plan_sequences(length_counts, capacity)), _SLOT_SCHEMA
    )

    hashed = pieces.select(
        "length", F.xxhash64("*").alias("draw"), F.struct("*").alias("row")
    )
    bucket_counts_sql = ", ".join(
        str(1 + math.isqrt(length_counts.get(length, 0)))
        for length in range(capacity + 1)
    )
    bucket = F.expr(f"pmod(draw, array({bucket_counts_sql})[length])")
    ranked = with_prefix_sum(hashed, "rank", F.lit(1), ["length"], ["draw"], bucket)
    assigned_pieces = ranked.join(
        F.broadcast(slots),
        F.expr("length = size AND rank >= first_rank AND rank < end_rank"),
    )
    return assigned_pieces.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV uses AS sequence_id",
        "first_offset + (rank - first_rank) % uses * length AS offset",
    )


def _generate_slots(plan: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and piece length, mapping a range of ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for length, n_pieces in lengths.items():
            yield length, next_rank[length], next_rank[
                length
            ] + n_pieces * repeats, n_pieces, sequence_id, offset
            next_rank[length] += n_pieces * repeats
            offset += n_pieces * length
        sequence_id += repeats


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select("sequence_id", ids, "pieces.doc_id", "pieces.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    return assign_to_sequences(
        with_checksum(tokenize_into_pieces(read_documents(spark, data_dir))).drop("ids")
    )
