"""Connection health metrics for the remote archive, computed from the attempt log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.functions.numbers import null_to_zero
from scanledger.functions.text import fill_blank
from scanledger.functions.times import seconds_between, start_of_hour, start_of_minute
from scanledger.operators.keyed import deduplicate_by_seq
from scanledger.operators.ordered import (
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from scanledger.schemas import DROPPED, FINISHED, REFUSED

# The remote archive resets all connections when this rate limit is exceeded.
MAX_REQUESTS_PER_MINUTE = 700

MINUTE = timedelta(minutes=1)


def has_failed() -> Column:
    return F.col("outcome").isin(REFUSED, DROPPED)


def summarize_failures_by_hour(attempts: DataFrame) -> DataFrame:
    """Aggregate outcomes and download throughput by worker and hour of day.

    Attempts are bucketed by end time, or by start time if the end is missing or precedes the start.
    """
    deduped = deduplicate_by_seq(
        attempts, "worker", "started_at", "ended_at", "outcome", "images_received"
    )
    has_valid_end = F.col("ended_at") >= F.col("started_at")
    is_measurable = has_valid_end & (F.col("outcome") == FINISHED)
    hour = F.hour(
        F.when(has_valid_end, F.col("ended_at")).otherwise(F.col("started_at"))
    )
    total_images = F.sum(F.when(is_measurable, null_to_zero("images_received")))
    total_seconds = F.sum(
        F.when(is_measurable, seconds_between("started_at", "ended_at"))
    ).cast("double")
    return deduped.groupBy("worker", hour.alias("hour_of_day")).agg(
        F.count("*").alias("attempts"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in (REFUSED, DROPPED, FINISHED)
        ],
        (F.count_if(has_failed()) / F.count("*")).alias("failure_rate"),
        F.try_divide(total_images, total_seconds).alias("images_per_second"),
    )


def aggregate_transfer_windows(
    attempts: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "30 minutes",
) -> DataFrame:
    """Aggregate volume and failures per worker over sliding windows of start time. Supports streaming input."""
    deduped = attempts.select(
        "seq", "worker", "started_at", "outcome", "images_received"
    ).dropDuplicates(["seq"])
    windows = deduped.groupBy(
        F.window("started_at", window_duration, slide_duration), "worker"
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("outcome") == FINISHED).alias("finished"),
        F.count_if(has_failed()).alias("failed"),
        F.sum(null_to_zero("images_received")).alias("images"),
    )
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    return windows.select(*bounds, "*").drop("window")


def detect_link_outages(
    attempts: DataFrame, min_failure_percent: int = 80, min_failures: int = 3
) -> DataFrame:
    """Find maximal runs of consecutive minutes that each have a failure rate of at least `min_failure_percent`.

    A minute without attempts ends a run. Runs with fewer than `min_failures` failures are discarded as noise.
    """
    flagged_attempts = attempts.withColumns(
        {"minute": start_of_minute("started_at"), "failed": has_failed()}
    )
    failing_minutes = (
        deduplicate_by_seq(flagged_attempts, "minute", "failed")
        .groupBy("minute")
        .agg(F.count_if("failed").alias("failures"), F.count("*").alias("attempts"))
        .filter(F.col("failures") * 100 >= F.col("attempts") * min_failure_percent)
    )
    # Gaps and islands: subtracting the row number gives consecutive minutes the same group key.
    runs = with_row_number(failing_minutes, ["minute"]).select(
        "minute",
        "failures",
        (F.col("minute") - F.lit(MINUTE) * F.col("position")).alias("run"),
    )
    outages = runs.groupBy("run").agg(
        F.min("minute").alias("outage_start"),
        (F.max("minute") + MINUTE).alias("outage_end"),
        F.count("*").alias("minutes"),
        F.sum("failures").alias("failed_attempts"),
    )
    affected_counts = (
        flagged_attempts.filter("failed")
        .join(runs, "minute")
        .groupBy("run")
        .agg(
            F.count_distinct("seriesinstanceuid").alias("series_hit"),
            F.count_distinct("worker").alias("workers_hit"),
        )
    )
    return (
        outages.filter(F.col("failed_attempts") >= min_failures)
        .join(affected_counts, "run")
        .drop("run")
    )


def compute_request_rate_peaks(
    attempts: DataFrame, ceiling: int = MAX_REQUESTS_PER_MINUTE
) -> DataFrame:
    """Return each clock hour's peak request count over the 60-second windows ending at one of its requests.

    Each request adds +1 when it starts and -1 a minute later, so the rate is a single running
    sum. A sliding window frame would take time quadratic in the size of a burst.
    """
    started_at = F.col("started_at")
    deltas = deduplicate_by_seq(attempts, "started_at").select(
        F.stack(F.lit(2), started_at, F.lit(1), started_at + MINUTE, F.lit(-1)).alias(
            "instant", "step"
        )
    )
    net_deltas = deltas.groupBy("instant").agg(
        F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("requests")
    )
    request_rates = (
        with_running_aggregates(
            net_deltas, [], ["instant"], earlier=sum_before("change")
        )
        .filter(F.col("requests") > 0)
        .withColumn("load", F.col("earlier") + F.col("change"))
    )
    hourly_peaks = request_rates.groupBy(
        start_of_hour("instant").alias("hour_start")
    ).agg(
        F.sum("requests").alias("requests"),
        F.max("load").alias("peak_per_minute"),
        F.min_by("instant", F.struct(-F.col("load"), "instant")).alias("peak_at"),
    )
    return hourly_peaks.withColumn("over_limit", F.col("peak_per_minute") > ceiling)


def approx_transfer_quantiles(
    attempts: DataFrame, series: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate duration percentiles of finished transfers per modality, with a relative rank error of 1/`accuracy`."""
    finished = attempts.filter(
        (F.col("outcome") == FINISHED) & (F.col("ended_at") >= F.col("started_at"))
    )
    durations = finished.withColumn(
        "seconds", seconds_between("started_at", "ended_at").cast("double")
    )
    summary = (
        deduplicate_by_seq(durations, "seriesinstanceuid", "seconds")
        .join(
            series.select("seriesinstanceuid", "modality"), "seriesinstanceuid", "left"
        )
        .groupBy(fill_blank("modality").alias("modality"))
        .agg(
            F.count("*").alias("n_attempts"),
            F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias(
                "quantiles"
            ),
            F.max("seconds").alias("max_seconds"),
        )
    )
    quantiles = [
        F.col("quantiles")[index].alias(f"p{percentile}_seconds")
        for index, percentile in enumerate((50, 90, 99))
    ]
    return summary.select("modality", "n_attempts", *quantiles, "max_seconds")
