"""Skew-aware joins that salt hot keys and measure a table's size before broadcasting it."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from clickweir.functions.numbers import is_in_values
from clickweir.runtime import shuffle_width

BROADCAST_BYTES = 64 * 2**20
HOT_ROWS = 20_000
HOT_PAIRS = 250_000
MAX_HOT_KEYS = 4096
_PROBE_FRACTION = 0.01


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the skewed keys that need splitting. They affect partitioning only, never the result."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def match(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return is_in_values(f"xxhash64({', '.join(self.columns)})", self.hashes)


def hot_keys(rows: DataFrame, on: Sequence[str]) -> HotKeys:
    """Sample the rows to find keys that fill at least a quarter of a shuffle partition and reach `HOT_ROWS` rows."""
    sample = rows.select(F.xxhash64(*on).alias("key_hash")).sample(
        _PROBE_FRACTION, seed=0
    )
    return _top_keys_by_weight(
        sample.withColumn("weight", F.lit(1 / _PROBE_FRACTION)), on, HOT_ROWS
    )


def _top_keys_by_weight(
    weighted_keys: DataFrame, on: Sequence[str], least: int
) -> HotKeys:
    """Return the top keys by total `weight`, excluding those below `least` or with a small share of the total."""
    totals = (
        weighted_keys.rollup("key_hash")
        .agg(F.sum("weight").alias("total"))
        .filter(F.col("total") >= least)
    )
    weights = dict(totals.orderBy(F.desc("total")).limit(1 + MAX_HOT_KEYS).collect())
    skew_threshold = (
        weights.pop(None, 0) / shuffle_width(weighted_keys.sparkSession) / 4
    )
    return HotKeys(
        tuple(on),
        tuple(
            key_hash for key_hash, weight in weights.items() if weight >= skew_threshold
        ),
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check that the session allows broadcast joins and the measured size of `rows` is within the limit."""
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if not broadcast_enabled or not all(
        isinstance(field.dataType, AtomicType) for field in rows.schema
    ):
        return False
    row_bytes = F.lit(8 * (len(rows.columns) + 1))
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    typical: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table, broadcasting it if it is small enough and using `skew_join` otherwise.

    If the facts are expensive to compute, pass `typical` as a proxy DataFrame for hot key detection.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return skew_join(
        facts, lookup, on, how, hot=None if typical is None else hot_keys(typical, on)
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a lookup table of any size with few rows per key. `how` must be inner or a left join variant.

    Facts with a hot key are salted across all tasks, and the matching lookup rows are replicated for each salt.
    The salt is derived from the partition ID, which also spreads identical rows and stays the same when a
    task is recomputed.
    """
    hot = hot_keys(facts, on) if hot is None else hot
    if not hot:
        return facts.join(lookup, list(on), how)
    is_hot = hot.match()
    num_salts = shuffle_width(facts.sparkSession)
    salted = facts.withColumn(
        "_salt", _assign_salt(is_hot, F.spark_partition_id(), num_salts)
    )
    return salted.join(
        lookup.withColumn("_salt", _explode_salts(is_hot, num_salts)),
        [*on, "_salt"],
        how,
    ).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two tables, splitting keys with skewed output, which adaptive query execution (AQE) cannot detect."""

    def count_by_key(rows: DataFrame, count_col: str) -> DataFrame:
        return rows.groupBy(F.xxhash64(*on).alias("key_hash")).agg(
            F.count("*").cast("double").alias(count_col)
        )

    key_counts = count_by_key(left, "left_rows").join(
        count_by_key(right, "right_rows"), "key_hash"
    )
    hot = _top_keys_by_weight(
        key_counts.withColumn("weight", F.col("left_rows") * F.col("right_rows")),
        on,
        HOT_PAIRS,
    )
    return _tiled_join(
        left,
        right,
        on,
        hot,
        side=math.ceil(math.sqrt(4 * shuffle_width(left.sparkSession))),
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], hot: HotKeys, side: int
) -> DataFrame:
    """Inner join two tables, salting both to split each hot key's pairs into a `side` x `side` grid of tiles.

    This handles skew in either input while replicating each hot row only `side` times.
    """
    if not hot:
        return left.join(right, list(on))
    is_hot = hot.match()
    join_keys = [*on, "_across", "_down"]

    def partition_by_tile(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = rows.withColumn(
            salt_col, _assign_salt(is_hot, F.xxhash64(*rows.columns), side)
        )
        salted = salted.withColumn(replica_col, _explode_salts(is_hot, side))
        # Tiles are small but expensive to join. An explicit partition count stops AQE from coalescing them.
        return salted.repartition(shuffle_width(rows.sparkSession), *join_keys)

    return (
        partition_by_tile(left, "_across", "_down")
        .join(partition_by_tile(right, "_down", "_across"), join_keys)
        .drop("_across", "_down")
    )


def _assign_salt(is_hot: Column, salt_source: Column, num_salts: int) -> Column:
    return (
        F.when(is_hot, F.pmod(salt_source, F.lit(num_salts))).otherwise(0).cast("int")
    )


def _explode_salts(is_hot: Column, num_salts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0)))
