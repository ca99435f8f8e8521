"""Compute Stupid Backoff scores (Brants et al., 2007) with n-gram aggregations and joins.

Documents are exploded into n-grams, identified by 64-bit hashes. The count table is range-partitioned
by hash into `part`s. Counting aggregates each partition; scoring joins each partition to its n-grams,
then aggregates the results per document. The count table is never broadcast or collected to the driver.

One Spark row per n-gram would shuffle many times the corpus size, so n-grams are packed into binary
columns, one row per document block and partition. They are deduplicated within each block, so frequent
n-grams do not cause skew. Partitions are processed in `waves`, and each wave's shuffle files are removed
before the next starts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickweir.llm.batches import (
    Batches,
    split_batches_by_size,
    expand_ranges,
    map_batches,
    pack_binary,
    run_start_mask,
    unpack_binary,
)
from clickweir.llm.corpus import (
    LARGE_ROW_WRITE_OPTIONS,
    select_id_and_text,
    read_documents,
    store,
)
from clickweir.runtime import release_materialized, shuffle_width

ORDER = 3
BACKOFF = 0.4
WAVES = 4

_BLOCK = "doc_ids array<bigint>, lengths binary, vocabulary binary, words binary, n_words bigint"
_PACKED_COUNTS = "counts binary, large_counts binary"
_COUNTS = f"part int, ngrams binary, {_PACKED_COUNTS}"
_SCORE = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unseen bigint, log10_score double"
_LARGE = 255
_BLOCK_BYTES = 4 * 2**20
_NGRAMS_PER_PART = 2**21
_BATCHES_PER_SUM = 64
_BLOCKS_PER_JOIN = 2**21
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramCounts:
    """Counts of all n-grams up to `order` in a corpus of `n_words` words.

    `table` has one row per partition, with sorted 64-bit hashes in `ngrams` and one byte per n-gram in
    `counts`. The value 255 marks an overflow: the count is the next 64-bit integer in `large_counts`.
    """

    table: DataFrame
    parts: int
    order: int
    n_words: int


def count_ngrams(
    docs: DataFrame, order: int = ORDER, waves: int = WAVES
) -> NgramCounts:
    """Count n-grams in all rows, including duplicates. Text is split on ASCII whitespace and A-Z is lowercased."""
    blocks = _tokenize_blocks(docs)
    counts = _count(blocks, order, waves, least=1)
    release_materialized(blocks)
    return counts


def score_documents(
    docs: DataFrame, counts: NgramCounts, backoff: float = BACKOFF, waves: int = WAVES
) -> DataFrame:
    """Score documents against the n-gram counts of a reference corpus.

    A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by `backoff`
    for each context word dropped. An unseen word backs off once more, to 1 / (corpus word count + 1).
    The output has `doc_id`, `n_words`, `n_backoffs`, `n_unseen`, the summed `log10_score` and `perplexity`.

    Returns one row per input row, including null and duplicate ids. Null or blank text scores 0 and has
    null perplexity. Long texts are not truncated. Other columns are ignored. Empty input returns no
    rows. If the reference corpus is empty, every word is unseen.
    """
    return _score(_tokenize_blocks(docs), counts, backoff, waves, leave_out=False)


def score_leave_one_out(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, waves: int = WAVES
) -> DataFrame:
    """Like `score_documents`, but score each row against all other rows, including its duplicates."""
    blocks = _tokenize_blocks(docs)
    # Prune singleton n-grams from the count table, since no other document contains them.
    return _score(
        blocks, _count(blocks, order, waves, least=2), backoff, waves, leave_out=True
    )


def _tokenize_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into numbered blocks, encoding `words` as indexes into the block's hashed `vocabulary`."""

    def tokenize(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _BLOCK_BYTES):
            tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
            is_word = pc.not_equal(tokens.flatten(), "")
            words = (
                tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
            )
            lengths = np.bincount(
                tokens.value_parent_indices().filter(is_word), minlength=len(batch)
            )
            hashes = map(
                xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [lengths.tobytes()],
                    "vocabulary": [np.fromiter(hashes, np.uint64).tobytes()],
                    "words": [words.indices.to_numpy().tobytes()],
                    "n_words": [len(words)],
                }
            )

    blocks = map_batches(select_id_and_text(docs), tokenize, _BLOCK).withColumn(
        "block", F.monotonically_increasing_id()
    )
    return store(blocks, "word-blocks", LARGE_ROW_WRITE_OPTIONS)


def _hash_ngrams(block: dict, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to `order`, yield a mask of the words that end an n-gram and the hashes of those n-grams."""
    word_hashes = np.frombuffer(block["vocabulary"], np.uint64)[
        np.frombuffer(block["words"], np.int32)
    ]
    positions = expand_ranges(0, np.frombuffer(block["lengths"], np.int64))
    hashes = word_hashes
    for context_length in range(order):
        if context_length:
            hashes = (
                np.roll(hashes ^ (hashes >> np.uint64(29)), 1) * _ODD_MULTIPLIER
                + word_hashes
            )
        is_end = positions >= context_length
        yield is_end, hashes[is_end]


def _pack_counts(counts: np.ndarray, bounds: Sequence[int]) -> dict[str, pa.Array]:
    overflow_idx = np.flatnonzero(counts >= _LARGE)
    return {
        "counts": pack_binary(np.minimum(counts, _LARGE).astype(np.uint8), bounds),
        "large_counts": pack_binary(
            counts[overflow_idx], np.searchsorted(overflow_idx, bounds)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = unpack_binary(rows["counts"])[0].astype(np.int64)
    counts[counts == _LARGE] = unpack_binary(rows["large_counts"], "i8")[0]
    return counts


def _split_into_waves(n_partitions: int, waves: int) -> list[range]:
    return [
        range(*span)
        for span in pairwise(
            sorted({n_partitions * i // waves for i in range(waves + 1)})
        )
    ]


def _partition_ngrams(
    blocks: DataFrame, order: int, n_partitions: int, wave: range
) -> DataFrame:
    """Return the sorted distinct `ngrams` and their `counts` per `block` and `part` for one wave."""
    partition_width = (2**64 - 1) // n_partitions + 1
    low = wave.start * partition_width
    high = wave.stop * partition_width

    def explode_ngrams(batches: Batches) -> Batches:
        for block in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            wave_hashes = [
                hashes[(hashes >= low) & (hashes < high)]
                for _, hashes in _hash_ngrams(block, order)
            ]
            ngrams, counts = np.unique(np.concatenate(wave_hashes), return_counts=True)
            partition_ids = (ngrams // partition_width).astype(np.int32)
            bounds = np.append(
                np.flatnonzero(run_start_mask(partition_ids)), len(partition_ids)
            )
            yield pa.record_batch(
                {
                    "part": partition_ids[bounds[:-1]],
                    "ngrams": pack_binary(ngrams, bounds),
                    **_pack_counts(counts, bounds),
                    "block": np.full(len(bounds) - 1, block["block"]),
                }
            )

    return map_batches(
        blocks.drop("doc_ids"), explode_ngrams, f"{_COUNTS}, block bigint"
    )


def _sum_counts(batches: Sequence[pa.RecordBatch], least: int) -> pa.RecordBatch:
    """Sum one partition's counts by n-gram, dropping totals below `least`."""
    rows = pa.Table.from_batches(
        [
            batch.select(["part", "ngrams", "counts", "large_counts"])
            for batch in batches
        ]
    )
    ngrams, inverse = np.unique(
        unpack_binary(rows["ngrams"], "u8")[0], return_inverse=True
    )
    counts = np.bincount(inverse, _unpack_counts(rows)).astype(np.int64)
    ngrams = ngrams[counts >= least]
    counts = counts[counts >= least]
    partition_id = batches[0]["part"][:1]
    bounds = [0, len(ngrams)]
    return pa.record_batch(
        {
            "part": partition_id,
            "ngrams": pack_binary(ngrams, bounds),
            **_pack_counts(counts, bounds),
        }
    )


def _count(blocks: DataFrame, order: int, waves: int, least: int) -> NgramCounts:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            pending = (
                [_sum_counts(pending, 1), batch]
                if len(pending) == _BATCHES_PER_SUM
                else [*pending, batch]
            )
        yield _sum_counts(pending, least)

    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_partitions = max(
        math.ceil(order * n_words / _NGRAMS_PER_PART),
        shuffle_width(blocks.sparkSession),
        2,
    )
    tables = [
        store(
            _partition_ngrams(blocks, order, n_partitions, wave)
            .groupBy("part")
            .applyInArrow(aggregate_partition, _COUNTS),
            "counts",
            LARGE_ROW_WRITE_OPTIONS,
        )
        for wave in _split_into_waves(n_partitions, waves)
    ]
    return NgramCounts(reduce(DataFrame.union, tables), n_partitions, order, n_words)


def _join_counts(wanted: pa.Table, table: pa.Table) -> pa.Table:
    """Left join the n-grams in `wanted` to one partition's counts, preserving order. Unmatched n-grams get 0."""
    ngrams, bounds = unpack_binary(wanted["ngrams"], "u8")
    known_ngrams = unpack_binary(table["ngrams"], "u8")[0]
    counts = _unpack_counts(table)
    joined_counts = (
        pa.array(counts).take(pc.index_in(ngrams, pa.array(known_ngrams))).fill_null(0)
    )
    return pa.table(
        {
            "block": wanted["block"],
            "part": wanted["part"],
            **_pack_counts(joined_counts.to_numpy(), bounds),
        }
    )


def _score(
    blocks: DataFrame, counts: NgramCounts, backoff: float, waves: int, leave_out: bool
) -> DataFrame:
    order, n_words = counts.order, counts.n_words
    # Every block looks up the most frequent n-grams, so salt the join key with `lane` when there are very many blocks.
    n_salts = 1 + blocks.count() // _BLOCKS_PER_JOIN

    def sum_scores(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        counts_in_hash_order = _unpack_counts(block_counts.sort_by("part"))
        return _score_block(
            block.to_pylist()[0],
            counts_in_hash_order,
            order,
            n_words,
            backoff,
            leave_out,
        )

    def join_wave(wave: range) -> DataFrame:
        table = counts.table.filter(F.col("part").between(wave[0], wave[-1]))
        lookups = _partition_ngrams(blocks, order, counts.parts, wave).drop(
            "counts", "large_counts"
        )
        lookups = lookups.withColumn("lane", F.pmod(F.hash("block"), F.lit(n_salts)))
        table = table.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        cogrouped = lookups.groupBy("part", "lane").cogroup(
            table.groupBy("part", "lane")
        )
        return store(
            cogrouped.applyInArrow(
                _join_counts, f"block bigint, part int, {_PACKED_COUNTS}"
            ),
            "found",
            LARGE_ROW_WRITE_OPTIONS,
        )

    joined_counts = reduce(
        DataFrame.union, map(join_wave, _split_into_waves(counts.parts, waves))
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(joined_counts.groupBy("block"))
        .applyInArrow(sum_scores, _SCORE)
    )
    return scores.withColumn(
        "perplexity", F.expr("pow(10, -try_divide(log10_score, n_words))")
    )


def _score_block(
    block: dict,
    corpus_counts: np.ndarray,
    order: int,
    n_words: int,
    backoff: float,
    leave_out: bool,
) -> pa.Table:
    """Score a block's documents, given the corpus count of each of its distinct n-grams."""
    lengths = np.frombuffer(block["lengths"], np.int64)
    doc_idx = np.repeat(np.arange(len(lengths)), lengths)
    positions = expand_ranges(0, lengths)
    end_masks, hashes = zip(*_hash_ngrams(block, order), strict=True)
    ngram_ids_by_order = np.split(
        np.unique(np.concatenate(hashes), return_inverse=True)[1],
        np.cumsum(list(map(len, hashes))),
    )

    context_count = n_words - leave_out * lengths[doc_idx]
    frequency = 1 / (context_count + 1)
    matched_order = np.zeros(len(positions), np.int64)
    for is_end, ngram_ids in zip(end_masks, ngram_ids_by_order, strict=False):
        count = np.zeros(len(positions), np.int64)
        count[is_end] = corpus_counts[ngram_ids]
        if leave_out:
            doc_ngram_keys = (
                doc_idx[count > 0] * len(corpus_counts) + ngram_ids[count[is_end] > 0]
            )
            _, inverse, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            count[count > 0] -= in_doc_counts[inverse]
        is_known = (count > 0) & (context_count > 0)
        frequency[is_known] = count[is_known] / context_count[is_known]
        matched_order += is_known
        context_count = np.roll(count, 1)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values, len(lengths)).astype(np.float64)

    backoffs = np.minimum(positions + 1, order) - matched_order
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_words": lengths,
            "n_backoffs": sum_by_document(backoffs).astype(np.int64),
            "n_unseen": sum_by_document(matched_order == 0).astype(np.int64),
            "log10_score": sum_by_document(
                np.log10(frequency) + backoffs * math.log10(backoff)
            ),
        }
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against a trigram model of the rest of the corpus."""
    return score_leave_one_out(read_documents(spark, data_dir))


BACKOFF_SCORES_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered
), ngrams AS (
    SELECT *, lag(word) OVER in_text AS second, lag(word, 2) OVER in_text AS first
    FROM placed WINDOW in_text AS (PARTITION BY doc ORDER BY place)
), counted AS (
    SELECT doc, place, count(*) OVER () - n_words AS others,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY doc, word) AS ones,
        if(place > 1, count(*) OVER (PARTITION BY second, word)
            - count(*) OVER (PARTITION BY doc, second, word), 0) AS twos,
        if(place > 2, count(*) OVER (PARTITION BY first, second, word)
            - count(*) OVER (PARTITION BY doc, first, second, word), 0) AS threes
    FROM ngrams
), scored AS (
    SELECT doc, ones, least(place, 3) - sign(ones) - sign(twos) - sign(threes) AS backoffs,
        CASE WHEN threes > 0 THEN threes / lag(twos) OVER in_text WHEN twos > 0 THEN twos / lag(ones) OVER in_text
             WHEN ones > 0 THEN ones / others ELSE 1 / (others + 1) END AS frequency
    FROM counted WINDOW in_text AS (PARTITION BY doc ORDER BY place)
)
SELECT doc_id, count(frequency) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (ones = 0) AS n_unseen, coalesce(fsum(log10(frequency) + backoffs * log10(0.4)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM numbered LEFT JOIN scored USING (doc) GROUP BY doc, doc_id
"""
