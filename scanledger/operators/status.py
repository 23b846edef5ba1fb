"""Derive series download status from the attempt log and the workers' status events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.text import fill_blank
from scanledger.functions.times import seconds_between
from scanledger.operators.keyed import latest_per_key, deduplicate_by_seq
from scanledger.operators.merge import update_rows
from scanledger.operators.ordered import running_min_after, with_running_aggregates
from scanledger.schemas import (
    COMPLETE,
    DROPPED,
    FINISHED,
    IN_PROGRESS,
    PENDING,
    REFUSED,
)

# Download client limits: dropped attempts per series, and the timeout for a single transfer.
MAX_RETRIES = 20
NETWORK_TIMEOUT = timedelta(seconds=3000)


def compute_transfer_outcomes(
    attempts: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Compute the transfer status of each series in the attempt log.

    One finished attempt completes a series, even if the archive reported failed images; `had_failures`
    flags those. A series is `exhausted` once dropped attempts have used up its retries. Refused
    connections do not count toward the retry limit and leave it pending.
    """
    deduped = deduplicate_by_seq(
        attempts, "seriesinstanceuid", "outcome", "failed_responses", "started_at"
    )
    counts = deduped.groupBy("seriesinstanceuid").agg(
        F.count("*").alias("attempts"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in (REFUSED, DROPPED, FINISHED)
        ],
        (F.count_if(F.col("failed_responses") > 0) > 0).alias("had_failures"),
        F.max("started_at").alias("last_started_at"),
    )
    status = (
        F.when(F.col(FINISHED) > 0, COMPLETE)
        .when(F.col(DROPPED) > 0, IN_PROGRESS)
        .otherwise(PENDING)
    )
    retries_exhausted = (F.col(FINISHED) == 0) & (F.col(DROPPED) >= max_retries)
    return counts.select(
        "seriesinstanceuid",
        status.alias("status"),
        "attempts",
        REFUSED,
        DROPPED,
        FINISHED,
        retries_exhausted.alias("exhausted"),
        "had_failures",
        "last_started_at",
    )


def since_requeue(attempts: DataFrame, requeues: DataFrame) -> DataFrame:
    """Drop attempts that started before their series was last requeued."""
    joined = attempts.join(requeues, "seriesinstanceuid", "left")
    return joined.filter("requeued_at IS NULL OR started_at >= requeued_at").select(
        *attempts.columns
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per series by `ts`, then `seq`.

    Late-arriving events do not override newer ones. Supports streaming input.
    """
    return latest_per_key(events, ["seriesinstanceuid"], ["ts", "seq"])


def overlay_statuses(series: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return a view of the series in which one `status` per UID overrides the catalog's `download_status`."""
    joined = series.join(
        statuses.select("seriesinstanceuid", "status"), "seriesinstanceuid", "left"
    )
    return joined.withColumn(
        "download_status", F.coalesce("status", "download_status")
    ).select(*series.columns)


def apply_statuses(series: DataFrame, statuses: DataFrame, now: datetime) -> DataFrame:
    """Return the series table with `download_status` updated from one `status` per series UID."""
    updates = statuses.select(
        "seriesinstanceuid", F.col("status").alias("download_status")
    )
    return update_rows(series, updates, "seriesinstanceuid", now)


def set_download_status(
    series: DataFrame, events: DataFrame, now: datetime
) -> DataFrame:
    """Return the series table with `download_status` updated from each series' latest event."""
    return apply_statuses(series, get_latest_events(events), now)


def find_status_drift(
    series: DataFrame, events: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Find series whose status is inconsistent across the catalog, the events and the attempt log."""
    catalog_statuses = series.select(
        "seriesinstanceuid",
        fill_blank("download_status", PENDING).alias("catalog_status"),
    )
    event_statuses = get_latest_events(events).select(
        "seriesinstanceuid", F.col("status").alias("event_status")
    )
    attempt_statuses = attempts.groupBy("seriesinstanceuid").agg(
        F.when(F.bool_or(F.col("outcome") == FINISHED), COMPLETE)
        .when(F.bool_or(F.col("outcome") == DROPPED), IN_PROGRESS)
        .alias("attempt_status")
    )
    statuses = (
        catalog_statuses.join(event_statuses, "seriesinstanceuid", "full")
        .join(attempt_statuses, "seriesinstanceuid", "full")
        .fillna(
            {
                "catalog_status": "unknown",
                "event_status": PENDING,
                "attempt_status": PENDING,
            }
        )
    )
    catalog = F.col("catalog_status")
    event = F.col("event_status")
    attempt = F.col("attempt_status")
    mismatched_source = (
        F.when(event == attempt, "catalog")
        .when(catalog == attempt, "events")
        .when(catalog == event, "attempts")
        .otherwise("all")
    )
    return statuses.filter((catalog != event) | (event != attempt)).withColumn(
        "odd_one", mismatched_source
    )


def detect_transfer_timeouts(
    events: DataFrame, timeout: timedelta = NETWORK_TIMEOUT
) -> DataFrame:
    """Match each start event to its series' next completion, flagging `timed_out` if none occurs within `timeout`."""
    deduped = deduplicate_by_seq(
        events, "seriesinstanceuid", "status", "ts"
    ).withColumn("ends", F.col("status") == COMPLETE)
    timeline = with_running_aggregates(
        deduped,
        ["seriesinstanceuid"],
        ["ts", "ends", "seq"],
        next_end=running_min_after(F.when(F.col("ends"), F.col("ts"))),
    )
    completed_at = F.when(F.col("next_end") <= F.col("ts") + timeout, F.col("next_end"))
    return timeline.filter(F.col("status") == IN_PROGRESS).select(
        F.col("seq").alias("start_seq"),
        "seriesinstanceuid",
        F.col("ts").alias("started_at"),
        completed_at.alias("completed_at"),
        seconds_between("ts", completed_at).cast("double").alias("wait_seconds"),
        completed_at.isNull().alias("timed_out"),
    )
