"""Streaming results in Parquet, partitioned by period so that batch cost depends on affected data, not total history.

This replaces watermarked streaming state. Nothing has to be evicted to keep the state small, so late
rows are never dropped: they simply update an older period.

Each batch scans only the affected periods, recomputes only its own keys, and writes only the delta:
new rows with `weight` 1, and retractions of the rows they replace with `weight` -1.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.operators.joins import lookup_join
from clickweir.runtime import read_folders, scratch_dir, scale_shuffle_partitions
from clickweir.schemas import BIGINT, conform_to_schema, build_schema
from clickweir.storage.partitioned import write_partitioned_parquet
from clickweir.storage.paths import Location, OwnFolder, DeferredCleanup

# Period numbers wrap modulo this value, which bounds the number of periods even with extreme clock skew.
PERIODS = 2**14
RETENTION = timedelta(minutes=10)
QUIET_WRITES = 100

# Maps each period to its segments, oldest first, as {version that wrote it: approximate row count}.
type _Layout = dict[int, dict[int, int]]


@dataclass(frozen=True)
class MergeSpec:
    """Defines how new rows are incrementally merged into a result with the same schema.

    `merge` combines rows with the same `key` and must be idempotent. `period` computes a row's period
    number. If a new row can affect rows in other periods, `reach` lists those periods and its own.
    Each input row contributes to at most `fan_out` result rows.
    """

    name: str
    schema: StructType
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    period: Column
    reach: Column | None = None
    fan_out: int = 1


class PeriodTable:
    """Stores the result of a `MergeSpec` under `<version>/period=<n>`. Supports one writer and multiple readers."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fold: MergeSpec,
        retention: timedelta = RETENTION,
    ):
        self.spark = spark
        self.fold = fold
        self.location = Location(spark, folder) / fold.name
        self._retirement = DeferredCleanup(retention)
        self._written: dict[int, OwnFolder] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, fold: MergeSpec) -> "PeriodTable":
        """Create an empty table in the session's shared scratch directory."""
        return cls(spark, scratch_dir(spark, "periods"), fold)

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read all rows, or only the given periods. Idle periods get compacted, so reading them is a plain scan."""
        _, _, layout = self._latest()
        selected = (
            layout.keys()
            if periods is None
            else layout.keys() & {period % PERIODS for period in periods}
        )
        compacted = {period for period in selected if len(layout[period]) == 1}
        merged_df = self._net(self._scan(_list_segments(layout, selected - compacted)))
        return (
            self._scan(_list_segments(layout, compacted))
            .union(merged_df)
            .drop("weight")
        )

    def related(self, df: DataFrame) -> DataFrame:
        """Return the stored rows that match a key in `df`, limited to the periods that `df` affects."""
        _, _, layout = self._latest()
        return self._related(
            df, _list_segments(layout, self._touched(df)) if layout else []
        )

    def add(self, df: DataFrame, write_id: str) -> None:
        """Atomically merge `df` into the table, unless the latest write had this ID. Evaluates `df` more than once."""
        latest_version, latest_id, layout = self._latest()
        if write_id == latest_id or not (period_counts := self._touched(df)):
            return
        df = conform_to_schema(df, self.fold.schema)
        affected_segments = _list_segments(layout, period_counts)
        segments_to_merge, sizes = _plan_segment_merge(
            layout, period_counts, quiet_since=latest_version - QUIET_WRITES
        )
        existing_df = self._related(df, affected_segments)
        delta_df = conform_to_schema(
            self.fold.merge(df.union(existing_df)), self.fold.schema
        ).selectExpr("*", "1L AS weight")
        if affected_segments or segments_to_merge:
            delta_df = self._net(
                delta_df.union(existing_df.selectExpr("*", "-1L")).union(
                    self._scan(segments_to_merge)
                )
            )

        staging_dir = self.location.staging()
        output_df = delta_df.withColumn(
            "period", F.pmod(self.fold.period, F.lit(PERIODS))
        )
        with scale_shuffle_partitions(output_df.sparkSession, sum(sizes.values())):
            write_partitioned_parquet(
                output_df.hint("rebalance", "period"), staging_dir.location, ["period"]
            )
        for period in (
            int(name.removeprefix("period=")) for name in staging_dir.location.names()
        ):
            layout.setdefault(period, {})[latest_version + 1] = sizes[period]
        manifest_entries = [
            (period, *segment)
            for period, segments in layout.items()
            for segment in segments.items()
        ]
        (staging_dir.location / "_layout.json").write_json(
            {"write_id": write_id, "pieces": manifest_entries}
        )
        staging_dir.move_to(self._folder(latest_version + 1))
        self._written[latest_version + 1] = staging_dir
        self._retire(
            segments_to_merge,
            still_used={version for _, version, _ in manifest_entries}
            | {latest_version + 1},
        )

    def _latest(self) -> tuple[int, str | None, _Layout]:
        """Return the version, write ID and segment layout of the latest write."""
        if not (names := self.location.names()):
            return 0, None, {}
        manifest = (self.location / names[-1] / "_layout.json").read_json()
        layout = {}
        for period, version, size in manifest["pieces"]:
            layout.setdefault(period, {})[version] = size
        return int(names[-1]), manifest["write_id"], layout

    def _touched(self, df: DataFrame) -> dict[int, int]:
        """Count the rows in `df` that affect each period."""
        period = (
            self.fold.period if self.fold.reach is None else F.explode(self.fold.reach)
        )
        return dict(
            df.select(period.alias("period"))
            .groupBy(F.pmod("period", F.lit(PERIODS)))
            .count()
            .collect()
        )

    def _related(self, df: DataFrame, pieces: Sequence[tuple[int, int]]) -> DataFrame:
        existing_df = self._scan(pieces)
        join_keys = self.fold.key
        if pieces:
            existing_df = self._net(
                lookup_join(
                    existing_df,
                    df.select(*join_keys).distinct(),
                    join_keys,
                    "left_semi",
                )
            )
        return existing_df.drop("weight")

    def _scan(self, pieces: Iterable[tuple[int, int]]) -> DataFrame:
        paths = [
            (self._folder(version) / f"period={period}").path
            for period, version in pieces
        ]
        schema = StructType([*self.fold.schema, *build_schema(weight=BIGINT)])
        return read_folders(self.spark, schema, paths, recursiveFileLookup="true")

    def _net(self, weighted_df: DataFrame) -> DataFrame:
        return (
            weighted_df.groupBy(*self.fold.schema.names)
            .agg(F.sum("weight").alias("weight"))
            .filter("weight <> 0")
        )

    def _folder(self, version: int) -> Location:
        return self.location / f"{version:012}"

    def _retire(self, pieces: Iterable[tuple[int, int]], still_used: set[int]) -> None:
        for period, version in pieces:
            if version in self._written and version in still_used:
                self._retirement.retire(self._written[version], f"period={period}")
        for version in self._written.keys() - still_used:
            self._retirement.retire(self._written.pop(version))


def _list_segments(layout: _Layout, periods: Iterable[int]) -> list[tuple[int, int]]:
    return [
        (period, version) for period in periods for version in layout.get(period, ())
    ]


def _plan_segment_merge(
    layout: _Layout, period_counts: Mapping[int, int], quiet_since: int
) -> tuple[list, dict[int, int]]:
    """Remove from `layout` the segments to compact into the next write. Return them and the new segment sizes.

    A period's newest segments are merged while they are less than twice the size of the new segment, which
    keeps both segment count and write amplification low. Idle periods are fully compacted.
    """
    segments_to_merge, sizes = [], dict(period_counts)
    for period, segments in layout.items():
        is_idle = len(segments) > 1 and max(segments) <= quiet_since
        while segments and (
            is_idle or segments[max(segments)] < 2 * sizes.get(period, 0)
        ):
            version, size = segments.popitem()
            segments_to_merge.append((period, version))
            sizes[period] = sizes.get(period, 0) + size
    return segments_to_merge, sizes
