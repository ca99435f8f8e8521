"""Exact substring deduplication (Lee et al., 2022) using a partitioned suffix array.

A window is the first `length` bytes of a suffix. Identical windows share an anchor (a minimizer hash), so
each anchor's suffixes can be sorted independently. Adjacent windows with the same anchor form a piece.
Most text is never shuffled: pieces with a unique anchor contain no repeats, and identical pieces need
only one representative.

A skewed anchor with too many distinct pieces for one task, such as the boundary of a passage quoted by a
third of the corpus, is split recursively using longer anchors. At the last level the anchor is the whole window.

Repeated word sequences are found in the same way, using word hashes as symbols instead of bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from clickweir.llm.batches import (
    Batches,
    split_batches_by_size,
    map_batches,
    chunk_slices,
    run_start_mask,
    unpack_binary,
    align_batches_to_key,
)
from clickweir.llm.corpus import (
    ROW_KEY_TYPE,
    hint_shuffle_hash,
    let,
    read_documents,
    updated_text_columns,
    row_key,
    store,
    text_or_empty,
    join_annotations,
)
from clickweir.llm.suffix_buckets import split_runs_by_anchor, find_repeat_starts
from clickweir.operators.joins import hot_keys, skew_join
from clickweir.runtime import release_materialized

MIN_LENGTH = 400
PASSAGE_WORDS = 51
GROUP_BYTES = 2 * 2**20

_BYTE, _WORD = np.dtype("u1"), np.dtype("<u8")
_TEXT_SCHEMA = f"key {ROW_KEY_TYPE}, origin int, content binary"
_PIECE_SCHEMA = f"key {ROW_KEY_TYPE}, origin int, start int, size int, anchor bigint, digest binary, recurs boolean"
_SPAN_SCHEMA = f"key {ROW_KEY_TYPE}, start int, size int"
_REACH_DIVISOR = 16
_SORT_BYTES = 2**16
_SPLIT_BYTES = 2**20


def find_repeated_spans(
    docs: DataFrame, length: int = MIN_LENGTH, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return the sorted, maximal `spans` of repeated bytes, as [`start`, `end`), for each row `key` with repeats.

    `group_bytes` limits how much data a task sorts per anchor. It affects performance only, not the result.
    """
    return _find_merged_spans(_to_binary_texts(docs), _BYTE, length, group_bytes)


def find_repeated_passages(
    docs: DataFrame, passage_words: int = PASSAGE_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Like `find_repeated_spans`, but with windows and spans measured in words, regardless of byte length.

    Words are split on ASCII whitespace and compared by 64-bit hash. Whitespace differences are ignored.
    """

    def hash_words(text: bytes) -> bytes:
        return np.fromiter(map(xxh3_64_intdigest, text.split()), _WORD).tobytes()

    def hash_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "content", _SPLIT_BYTES):
            content = pa.array(
                [hash_words(text) for text in batch["content"].to_pylist()], pa.binary()
            )
            yield pa.record_batch(
                {"key": batch["key"], "origin": batch["origin"], "content": content}
            )

    return _find_merged_spans(
        map_batches(
            _to_binary_texts(docs).filter("content IS NOT NULL"),
            hash_batches,
            _TEXT_SCHEMA,
        ),
        _WORD,
        passage_words,
        group_bytes,
    )


def _to_binary_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key().alias("key"),
        F.lit(0).alias("origin"),
        F.col("text").cast("binary").alias("content"),
    )


def _find_merged_spans(
    texts: DataFrame, dtype: np.dtype, length: int, group_bytes: int
) -> DataFrame:
    texts = texts.filter(F.length("content") >= length * dtype.itemsize)
    range_dfs = _find_repeated_ranges(
        texts, dtype, length, max(1, 2 * length // 3), group_bytes
    )
    ranges = (
        reduce(DataFrame.union, range_dfs)
        .distinct()
        .selectExpr("key", "start", "start + size AS end")
    )

    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn(
            "opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
        )
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy("key", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )


def _find_repeated_ranges(
    texts: DataFrame,
    dtype: np.dtype,
    length: int,
    grams_per_window: int,
    group_bytes: int,
) -> Iterator[DataFrame]:
    """Yield DataFrames of possibly overlapping ranges that together cover all repeated windows.

    Each input row holds the `content` at offset `origin` of document `key`. Offsets and sizes are in symbols.
    """
    pieces = store(_split_into_pieces(texts, dtype, length, grams_per_window), "pieces")
    shared_anchors = (
        pieces.groupBy("anchor")
        .agg(((F.count("*") > 1) | F.bool_or("recurs")).alias("met"))
        .filter("met")
    )
    shared_anchors = store(shared_anchors, "shared-anchors")
    hot_anchors = hot_keys(pieces, ["anchor"])
    shared_pieces = store(
        skew_join(pieces, shared_anchors, ["anchor"], "left_semi", hot_anchors),
        "shared-pieces",
    )
    representative = F.min(F.struct("key", "origin", "start", "size")).alias("example")
    variants = store(
        shared_pieces.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"), representative
        ),
        "variants",
    )
    release_materialized(pieces, shared_anchors)
    duplicates = variants.filter("copies > 1").select("anchor", "digest")
    yield skew_join(
        shared_pieces, duplicates, ["anchor", "digest"], "left_semi"
    ).select("key", "start", "size")

    is_oversized = (F.sum("example.size") * dtype.itemsize > group_bytes) & F.lit(
        grams_per_window > 1
    )
    anchor_stats = variants.groupBy("anchor").agg(
        F.min("copies").alias("rarest"), is_oversized.alias("crowded")
    )
    unresolved = skew_join(
        variants,
        store(anchor_stats.filter("rarest = 1"), "open-anchors"),
        ["anchor"],
        hot=hot_anchors,
    )
    candidates = store(
        _with_content(
            unresolved.select("example.*", "anchor", "crowded"), texts, dtype
        ),
        "contested",
    )
    yield _sort_suffixes(candidates.filter("NOT crowded"), dtype, length)
    if not (
        remaining := candidates.filter("crowded").selectExpr(
            "key", "start AS origin", "content"
        )
    ).isEmpty():
        yield from _find_repeated_ranges(
            remaining,
            dtype,
            length,
            max(1, grams_per_window // _REACH_DIVISOR),
            group_bytes,
        )


def _split_into_pieces(
    texts: DataFrame, dtype: np.dtype, length: int, grams_per_window: int
) -> DataFrame:
    """Return one row per run of windows sharing an `anchor`, with its `start` in the document, `size` and 128-bit `digest`."""

    def extract_pieces(batches: Batches) -> Batches:
        for batch in batches:
            content, offsets = unpack_binary(batch["content"], dtype.str)
            if not (
                run_chunks := list(
                    split_runs_by_anchor(content, offsets, length, grams_per_window)
                )
            ):
                continue
            starts, n_windows, anchors, recurs = map(
                np.concatenate, zip(*run_chunks, strict=True)
            )
            text_idx, sizes, view = (
                np.searchsorted(offsets, starts, "right") - 1,
                n_windows + length - 1,
                content.data,
            )
            origins = batch["origin"].to_numpy()[text_idx]
            bounds = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_idx),
                    "origin": origins,
                    "start": (origins + starts - offsets[text_idx]).astype(np.int32),
                    "size": sizes.astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "digest": pa.array(
                        [xxh3_128_digest(view[start:end]) for start, end in bounds],
                        pa.binary(),
                    ),
                    "recurs": recurs,
                }
            )

    return map_batches(texts, extract_pieces, _PIECE_SCHEMA)


def _with_content(pieces: DataFrame, texts: DataFrame, dtype: np.dtype) -> DataFrame:
    """Return the distinct pieces with their `content`. Pieces are grouped by text so each text is joined only once."""
    piece_list = F.collect_list(F.struct("start", "size", "anchor", "crowded")).alias(
        "own"
    )
    substring_expr = f"substring(content, (start - origin) * {dtype.itemsize} + 1, size * {dtype.itemsize})"
    return (
        texts.join(
            hint_shuffle_hash(pieces.groupBy("key", "origin").agg(piece_list)),
            ["key", "origin"],
        )
        .selectExpr("key", "origin", "content", "inline(own)")
        .selectExpr("key", "start", "anchor", "crowded", f"{substring_expr} AS content")
        .distinct()
    )


def _sort_suffixes(pieces: DataFrame, dtype: np.dtype, length: int) -> DataFrame:
    """Return the ranges covered by windows that occur more than once among pieces with the same anchor."""

    def find_ranges(batches: Batches) -> Batches:
        for batch in align_batches_to_key(batches, "anchor"):
            group_bounds = np.append(
                np.flatnonzero(run_start_mask(batch["anchor"].to_numpy())), len(batch)
            )
            for chunk in chunk_slices(
                np.diff(unpack_binary(batch["content"])[1][group_bounds]), _SORT_BYTES
            ):
                yield _find_ranges_in_batch(
                    batch[group_bounds[chunk.start] : group_bounds[chunk.stop]],
                    dtype,
                    length,
                )

    return map_batches(
        pieces.repartition("anchor").sortWithinPartitions("anchor"),
        find_ranges,
        _SPAN_SCHEMA,
    )


def _find_ranges_in_batch(
    pieces: pa.RecordBatch, dtype: np.dtype, length: int
) -> pa.RecordBatch:
    content, offsets = unpack_binary(pieces["content"], dtype.str)
    positions = find_repeat_starts(content, offsets, length)
    run_starts = np.flatnonzero(
        run_start_mask(
            positions - np.arange(len(positions)),
            np.searchsorted(offsets, positions, "right"),
        )
    )
    piece_idx = np.searchsorted(offsets, positions[run_starts], "right") - 1
    return pa.record_batch(
        {
            "key": pieces["key"].take(piece_idx),
            "start": (
                pieces["start"].to_numpy()[piece_idx]
                + positions[run_starts]
                - offsets[piece_idx]
            ).astype(np.int32),
            "size": (np.diff(run_starts, append=len(positions)) + length - 1).astype(
                np.int32
            ),
        }
    )


def _remove_spans(
    content: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return `content` as a string with `spans` removed. Valid UTF-8 is guaranteed only with `whole_characters`."""

    def is_continuation_byte(position: Column) -> Column:
        return F.substring(content, position + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )

    def align_to_char(position: Column, direction: int) -> Column:
        steps = F.array_repeat(F.lit(direction), 3 * whole_characters)
        return F.aggregate(
            steps,
            position,
            lambda pos, step: F.when(is_continuation_byte(pos), pos + step).otherwise(
                pos
            ),
        )

    def slice_content(start: Column, end: Column) -> Column:
        return F.substring(
            content,
            align_to_char(start, 1) + 1,
            align_to_char(end, -1) - align_to_char(start, 1),
        ).cast("string")

    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    return F.array_join(F.zip_with(starts, ends, slice_content), "")


def mark_repeats(
    docs: DataFrame,
    length: int = MIN_LENGTH,
    group_bytes: int = GROUP_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Add or replace the `removed_spans` (UTF-8 byte ranges) and `kept_bytes` columns.

    A byte is removed if it is part of a `length`-byte substring that also occurs elsewhere, in the same
    document or another. All occurrences are removed, including the first. Every row is a separate
    document, even with a null or duplicate id, so identical rows count as repeats of each other. Null
    text is treated as empty, and long texts are not truncated. Other columns pass through, and empty
    input returns no rows.

    If `passage_words` is set, also add `passage_spans` from `find_repeated_passages`. These spans are
    measured in words and do not affect what is removed.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        spans = F.coalesce(annotation["spans"], F.array())
        deduplicated_text = let(
            text_or_empty().cast("binary"),
            lambda content: _remove_spans(content, spans),
        )
        return {"removed_spans": spans, "kept_bytes": deduplicated_text.cast("binary")}

    annotated = join_annotations(
        docs,
        store(find_repeated_spans(docs, length, group_bytes), "spans"),
        build_columns,
    )
    if not passage_words:
        return annotated
    passages = store(
        find_repeated_passages(docs, passage_words, group_bytes), "passages"
    )
    return join_annotations(
        annotated,
        passages,
        lambda annotation: {
            "passage_spans": F.coalesce(annotation["spans"], F.array())
        },
    )


def remove_repeats(
    docs: DataFrame, length: int = MIN_LENGTH, passage_words: int | None = None
) -> DataFrame:
    """Remove the spans identified by `mark_repeats` from each text, including partially covered characters.

    A passage of short words can be under `length` bytes. If `passage_words` is set, the search uses half
    of `length`, and shorter spans are also removed if they contain at least that many words. `n_chars` is
    updated to match. Fully repeated texts become empty, and texts without repeats are unchanged.
    """

    def is_long_enough(content: Column, span: Column) -> Column:
        size = span["end"] - span["start"]
        passage = F.substring(content, span["start"] + 1, size).cast("string")
        return (size >= length) | (
            F.regexp_count(passage, F.lit(r"\S+")) >= F.lit(passage_words)
        )

    def build_columns(annotation: Column) -> dict[str, Column]:
        def deduplicate_text(content: Column) -> Column:
            return _remove_spans(
                content,
                F.filter(annotation["spans"], partial(is_long_enough, content)),
                whole_characters=True,
            )

        return updated_text_columns(
            docs,
            annotation.isNotNull(),
            let(F.col("text").cast("binary"), deduplicate_text),
        )

    return join_annotations(
        docs,
        store(
            find_repeated_spans(docs, length // 2 if passage_words else length), "spans"
        ),
        build_columns,
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the remainder.

    A repeated passage of over 50 words is kept if it is under 400 bytes. `n_passage_words` counts the words
    in all repeated passages, removed or not, and `has_repeats` flags documents with either kind of repeat.
    """
    annotated = mark_repeats(
        read_documents(spark, data_dir), passage_words=PASSAGE_WORDS
    )
    return annotated.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "aggregate(passage_spans, 0L, (total, span) -> total + span.end - span.start) AS n_passage_words",
        "size(removed_spans) + size(passage_spans) > 0 AS has_repeats",
    )
