"""The download queue: selecting pending series, assigning them to shards and requeuing them."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.functions.text import is_blank
from scanledger.functions.times import timestamp_literal
from scanledger.operators.keyed import latest_per_key
from scanledger.operators.merge import update_rows
from scanledger.operators.ordered import sum_before, with_running_aggregates
from scanledger.operators.progress import is_downloaded
from scanledger.operators.records import series_records
from scanledger.schemas import FAILED, FINISHED, IN_PROGRESS
from scanledger.scratch import checkpoint

DEFAULT_NUM_SHARDS = 3
BATCH_SIZE = 200
STALL_TIMEOUT = timedelta(days=1)

# Number of highest-load patients to assign greedily. Each remaining patient has under 0.5% of the total load.
MAX_GREEDY_ASSIGNMENTS = 200
_SHARD_ASSIGNMENT_SCHEMA = pa.schema({"patient_id": pa.string(), "shard": pa.int32()})


def filter_pending_downloads(
    series: DataFrame, include_stalled: bool = False
) -> DataFrame:
    """Return the series that no worker has claimed, plus those left 'in_progress' if `include_stalled` is set."""
    is_pending = is_blank("download_status")
    return series.filter(
        is_pending | (F.col("download_status") == IN_PROGRESS)
        if include_stalled
        else is_pending
    )


def build_download_worklist(
    patients: DataFrame,
    studies: DataFrame,
    series: DataFrame,
    include_stalled: bool = False,
) -> DataFrame:
    """Return the pending series with the keys that a download client needs. The join key is the study UID."""
    study_patients = studies.select("studyinstanceuid", "patient_id").join(
        patients, "patient_id", "left_semi"
    )
    return (
        filter_pending_downloads(series, include_stalled)
        .join(study_patients, "studyinstanceuid")
        .select(
            "seriesinstanceuid",
            "seriesdescription",
            "patient_id",
            "studyinstanceuid",
            "numberofimages",
        )
    )


def get_next_download_batch(
    worklist: DataFrame, size: int = BATCH_SIZE, shards: int = DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Return the first `size` series by UID, assigned round-robin to `shards` workers."""
    batch = worklist.orderBy("seriesinstanceuid").limit(size)
    row_index = F.row_number().over(Window.orderBy("seriesinstanceuid")) - 1
    return batch.select(
        "seriesinstanceuid",
        "patient_id",
        "studyinstanceuid",
        "seriesdescription",
        "numberofimages",
        (row_index % shards).alias("shard"),
    )


def assign_balanced_shards(
    worklist: DataFrame, shards: int = DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Split the whole worklist into shards of similar image load, keeping each patient in one shard.

    The highest-load patients are assigned greedily to the least-loaded shard. The rest are range-partitioned
    by cumulative load to fill each shard's remaining capacity. Shard loads then differ by no more than the
    largest patient load or 1% of the total, whichever is greater.
    """
    weight = F.greatest("numberofimages", F.lit(1))
    weighted_series = checkpoint(
        worklist.select("seriesinstanceuid", "patient_id", weight.alias("weight"))
    )
    patient_loads = weighted_series.groupBy("patient_id").agg(
        F.sum("weight").alias("load")
    )
    total_load = weighted_series.agg(F.sum("weight")).first()[0] or 0

    shard_loads, greedy_rows = [0] * shards, []
    for patient_id, load in patient_loads.orderBy(F.desc("load"), "patient_id").take(
        MAX_GREEDY_ASSIGNMENTS
    ):
        least_loaded_shard = shard_loads.index(min(shard_loads))
        shard_loads[least_loaded_shard] += load
        greedy_rows.append({"patient_id": patient_id, "shard": least_loaded_shard})
    greedy_assignments = worklist.sparkSession.createDataFrame(
        pa.Table.from_pylist(greedy_rows, _SHARD_ASSIGNMENT_SCHEMA)
    )

    unassigned_load = F.when(F.col("shard").isNull(), F.col("load"))
    cumulative_loads = with_running_aggregates(
        patient_loads.join(F.broadcast(greedy_assignments), "patient_id", "left"),
        [],
        ["patient_id"],
        start=sum_before(unassigned_load),
    )
    midpoint = F.col("start") + F.col("load") / 2
    boundaries = list(accumulate(_compute_shard_capacities(shard_loads, total_load)))[
        :-1
    ]
    range_shard = F.size(
        F.filter(
            F.lit(boundaries).cast("array<double>"),
            lambda boundary: boundary <= midpoint,
        )
    )
    assignments = cumulative_loads.select(
        "patient_id", F.coalesce("shard", range_shard).alias("shard")
    )
    return weighted_series.join(assignments, "patient_id").select(
        *weighted_series.columns, "shard"
    )


def _compute_shard_capacities(
    shard_loads: Sequence[int], total_load: int
) -> list[float]:
    """Return the additional load per shard that spreads `total_load` as evenly as the current loads allow."""
    eligible_loads = sorted(shard_loads)
    while eligible_loads[-1] * len(eligible_loads) > total_load:
        total_load -= eligible_loads.pop()
    return [max(total_load / len(eligible_loads) - load, 0.0) for load in shard_loads]


def find_series_to_requeue(
    series: DataFrame,
    attempts: DataFrame,
    responses: DataFrame,
    now: datetime,
    stall_timeout: timedelta = STALL_TIMEOUT,
) -> DataFrame:
    """Find the series to download again, each with its reason.

    'stalled': left in progress, never finished, and not attempted within `stall_timeout`.
    'failed': downloaded, but missing slices.
    'grown': downloaded, but the remote archive now reports more images than the catalog.
    """
    is_recent = F.col("started_at") >= timestamp_literal(now - stall_timeout)
    finished_or_recent = attempts.filter(
        (F.col("outcome") == FINISHED) | is_recent
    ).select("seriesinstanceuid", F.lit(True).alias("alive"))
    reported_counts = series_records(responses).select(
        "seriesinstanceuid", "seq", F.col("numberofimages").alias("reported_images")
    )
    reason = (
        F.when(
            (F.col("download_status") == IN_PROGRESS) & F.col("alive").isNull(),
            "stalled",
        )
        .when(is_downloaded() & (F.col("validation") == FAILED), "failed")
        .when(
            is_downloaded() & (F.col("reported_images") > F.col("numberofimages")),
            "grown",
        )
    )
    return (
        series.join(finished_or_recent.distinct(), "seriesinstanceuid", "left")
        .join(
            latest_per_key(reported_counts, ["seriesinstanceuid"]),
            "seriesinstanceuid",
            "left",
        )
        .select(
            "seriesinstanceuid",
            reason.alias("reason"),
            F.col("download_status").alias("old_status"),
            F.col("validation").alias("old_validation"),
            "numberofimages",
            "reported_images",
        )
        .filter(F.col("reason").isNotNull())
    )


def reset_to_pending(
    series: DataFrame, requeued: DataFrame, now: datetime
) -> DataFrame:
    """Return the series table with the download and validation status of the `requeued` series cleared."""
    null_string = F.lit(None).cast("string")
    updates = requeued.select(
        "seriesinstanceuid",
        null_string.alias("download_status"),
        null_string.alias("validation"),
    )
    return update_rows(series, updates, "seriesinstanceuid", now)
