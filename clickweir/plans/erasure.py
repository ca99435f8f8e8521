"""Apply visitor erasure (right to be forgotten) requests to the archive and the serving views."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import ALL_TIME
from clickweir.functions.hits import all_non_empty, sum_columns
from clickweir.functions.sql import ACTION_COUNTS_SQL
from clickweir.functions.weblog import VISITOR_PREFIX
from clickweir.operators.counts import count_actions_and_visitors
from clickweir.operators.joins import fits_broadcast, lookup_join, skew_join
from clickweir.plans.batch_layer import join_counts_and_visitors, upsert_to_tables
from clickweir.plans.late_hours import filter_to_key_hours
from clickweir.runtime import (
    collect_bounded,
    materialize,
    read_folders,
    release_materialized,
    scratch_dir,
)
from clickweir.schemas import BIGINT, PRODUCT_HOUR_KEY, TEXT, build_schema
from clickweir.sources.datasets import copy_saved_archive, copy_of_table, read_table
from clickweir.sources.offsets import save_resume_offsets
from clickweir.storage.keyed import KeyedTable
from clickweir.storage.partitioned import (
    FOLDERS_PER_STEP,
    PartitionedTable,
    compute_fingerprint,
)
from clickweir.storage.paths import Location
from clickweir.storage.serving import VIEWS

_VISITOR_ID_SCHEMA = build_schema(owner=TEXT)
_ERASED_COUNTS_SCHEMA = build_schema(
    product=TEXT, timestamp_hour=BIGINT, erased_rows=BIGINT
)


class ErasureIncompleteError(RuntimeError):
    """Raised when the archive still contains rows that should have been erased. Rerun to remove them."""


def _resolve_visitor_id() -> Column:
    """Return the row's visitor ID as `owner`. A legacy consumer stored it in the `page` column."""
    return (
        F.when(F.col("page").startswith(VISITOR_PREFIX), F.col("page"))
        .otherwise(F.col("visitor"))
        .alias("owner")
    )


class _ErasureTargets:
    """The visitor IDs to erase in a run. Their size is checked once; if they fit, every join broadcasts them."""

    def __init__(self, run_dir: Location):
        self._owners = read_folders(
            run_dir.spark, _VISITOR_ID_SCHEMA, [(run_dir / "owners").path]
        ).withColumn("erased", F.lit(True))
        self.broadcast = fits_broadcast(self._owners)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add an `erased` flag to each archived row. Rows are not shuffled when `broadcast` is true."""
        df = df.select("*", _resolve_visitor_id())
        if self.broadcast:
            joined = df.join(F.broadcast(self._owners), "owner", "left")
        else:
            joined = skew_join(df, self._owners, ["owner"], "left")
        return joined.fillna(False, ["erased"])


def erase_visitors(
    requests: DataFrame,
    archive: PartitionedTable,
    views: Sequence[KeyedTable],
    work_dir: str,
) -> DataFrame:
    """Remove all archived rows for the visitors in `requests`, and return `erased_rows` per product-hour.

    `views` are the speed view and both batch views. Affected product-hours are recomputed in the batch
    views, or deleted if no rows remain, and are deleted from the speed view. The archive's resume
    offsets are preserved, so erased hits are not re-ingested from the log.

    No other job may write to the archive concurrently. Each run persists its plan in `work_dir`, and the
    next call resumes any interrupted run. No files are deleted: those that contained erased rows, and
    all leftovers from compaction and expiry, are moved to the run's `removed` directory. The operator
    must permanently delete that directory to complete the erasure.
    """
    archive.recover()
    erasures_dir = Location(archive.spark, work_dir) / "erasures"
    incomplete_runs = [
        erasures_dir / name
        for name in erasures_dir.names()
        if not (erasures_dir / name / "done.json").exists()
    ]
    erased_counts = [
        _execute_erasure_plan(run_dir, archive, *views) for run_dir in incomplete_runs
    ]

    def write_plan(plan_dir: Location) -> None:
        visitor_ids = (
            requests.filter(all_non_empty("visitor"))
            .select(F.col("visitor").alias("owner"))
            .distinct()
        )
        visitor_ids.write.parquet((plan_dir / "owners").path)
        rows_to_erase = _ErasureTargets(plan_dir).mark(archive.read()).filter("erased")
        rows_to_erase.groupBy(*PRODUCT_HOUR_KEY).agg(
            F.count("*").alias("erased_rows")
        ).write.parquet((plan_dir / "losses").path)

    run_dir = erasures_dir / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    run_dir.create_once(write_plan)
    erased_counts.append(_execute_erasure_plan(run_dir, archive, *views))
    return (
        reduce(DataFrame.union, erased_counts)
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(*sum_columns("erased_rows"))
    )


def _execute_erasure_plan(
    run_dir: Location,
    archive: PartitionedTable,
    speed_view: KeyedTable,
    *batch_views: KeyedTable,
) -> DataFrame:
    """Execute a run's erasure plan, and return its erased row counts. Every step is idempotent."""
    targets = _ErasureTargets(run_dir)
    erased_counts = read_folders(
        archive.spark, _ERASED_COUNTS_SCHEMA, [(run_dir / "losses").path]
    )
    save_resume_offsets(archive, archive.read())
    for folders in batched(archive.folders(ALL_TIME), FOLDERS_PER_STEP):
        _rewrite_affected_folders(archive, folders, targets)
    archive.set_aside_leftovers(run_dir / "removed")
    remaining = archive.read()
    if not targets.mark(remaining).filter("erased").isEmpty():
        raise ErasureIncompleteError(archive.location.path)

    affected_keys = erased_counts.select(*PRODUCT_HOUR_KEY).dropna()
    activity = lookup_join(
        filter_to_key_hours(remaining, affected_keys),
        affected_keys,
        PRODUCT_HOUR_KEY,
        "left_semi",
    )
    totals = materialize(count_actions_and_visitors(activity), "recomputed")
    upsert_to_tables(totals, *batch_views)
    for view in batch_views:
        view.delete(affected_keys.join(totals, list(PRODUCT_HOUR_KEY), "left_anti"))
    speed_view.delete(affected_keys)
    release_materialized(totals)
    (run_dir / "done.json").write_json(True)
    return erased_counts


def _rewrite_affected_folders(
    archive: PartitionedTable, folders: Sequence[str], targets: _ErasureTargets
) -> None:
    """Rewrite the partition folders that contain rows for `targets`, dropping those rows."""
    archived = archive.read_folders(folders).select(
        "page", "visitor", "_metadata.file_path", "_metadata.row_index"
    )
    marked = targets.mark(archived).filter("erased OR row_index = 0")
    files = marked.groupBy("file_path").agg(F.bool_or("erased").alias("erased"))
    by_folder = files.groupBy(archive.folder_of("file_path"))
    affected_folders = by_folder.agg(
        compute_fingerprint("file_path"), F.bool_or("erased").alias("erased")
    ).filter("erased")
    if fingerprints := dict(
        collect_bounded(affected_folders.drop("erased"), len(folders), "folders")
    ):
        remaining = targets.mark(archive.read_folders(list(fingerprints))).filter(
            "NOT erased"
        )
        # A broadcast join leaves rows partitioned by source file, so they can be written back without a shuffle.
        archive.swap_in(
            archive.stage(
                remaining if targets.broadcast else archive.balanced(remaining)
            ),
            fingerprints,
        )


def visitor_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests, and return both batch views joined with the erased row count per key."""
    archive = copy_saved_archive(spark, data_dir)
    views = [copy_of_table(spark, data_dir, spec) for spec in VIEWS]
    requests = read_table(spark, data_dir, "erasure_requests")
    erased_counts = erase_visitors(requests, archive, views, scratch_dir(spark, "work"))
    return erased_counts.join(
        join_counts_and_visitors(*views[1:]), list(PRODUCT_HOUR_KEY), "full"
    ).fillna(0, ["erased_rows"])


VISITOR_ERASURE_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(if(starts_with(page, 'Visitor-'), page, visitor)
                       IN (SELECT visitor FROM erasure_requests WHERE visitor <> ''), false) AS erased
    FROM stored_activity),
losses AS (SELECT product, timestamp_hour, count(*) AS erased_rows FROM marked WHERE erased GROUP BY ALL),
remaining AS (
    SELECT product, timestamp_hour, {ACTION_COUNTS_SQL}, count(DISTINCT visitor) AS unique_visitors
    FROM marked WHERE NOT erased GROUP BY ALL)
SELECT * FROM losses LEFT JOIN remaining USING (product, timestamp_hour)
UNION ALL BY NAME
SELECT *, 0 AS erased_rows
FROM (FROM batch_activity_by_product FULL JOIN batch_visitors_by_product USING (product, timestamp_hour))
ANTI JOIN losses USING (product, timestamp_hour)
"""
