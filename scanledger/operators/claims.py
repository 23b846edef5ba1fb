"""Detects concurrent downloads of the same series by different workers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.functions.times import epoch_micros
from scanledger.operators.keyed import skew_join
from scanledger.schemas import DROPPED, FINISHED
from scanledger.scratch import checkpoint

_CELL_JOIN_KEYS = ["seriesinstanceuid", "width", "cell"]


def find_overlapping_claims(attempts: DataFrame) -> DataFrame:
    """Return pairs of attempts on the same series by different workers whose time intervals overlap."""
    first = F.least("earlier", "later")
    second = F.greatest("earlier", "later")
    return _join_overlapping_intervals(_get_multi_worker_intervals(attempts)).select(
        first["seq"].alias("first_seq"),
        second["seq"].alias("second_seq"),
        "seriesinstanceuid",
        first["worker"].alias("first_worker"),
        second["worker"].alias("second_worker"),
        ((F.least("earlier.end", "later.end") - F.col("later.start")) / 1e6).alias(
            "overlap_seconds"
        ),
        (F.col("earlier.finished") & F.col("later.finished")).alias("both_finished"),
    )


def _get_multi_worker_intervals(attempts: DataFrame) -> DataFrame:
    """Return the deduplicated intervals of connected attempts for series attempted by multiple workers.

    `width` is an interval's duration in microseconds, rounded down to a power of eight. `widths` lists the
    distinct widths in the series (at most twenty).
    """
    start = epoch_micros("started_at")
    end = epoch_micros("ended_at")
    is_finished = (F.col("outcome") == FINISHED).alias("finished")
    octal_digits = F.length(F.conv((end - start).cast("string"), 10, 8))
    connected = attempts.filter(
        F.col("outcome").isin(DROPPED, FINISHED)
        & (F.col("ended_at") > F.col("started_at"))
    )
    intervals = connected.select(
        "seriesinstanceuid",
        F.struct(
            "seq", "worker", is_finished, start.alias("start"), end.alias("end")
        ).alias("span"),
        F.pow(F.lit(8), octal_digits - 1).cast("long").alias("width"),
    )
    multi_worker_series = (
        intervals.groupBy("seriesinstanceuid")
        .agg(
            F.sort_array(F.collect_set("width")).alias("widths"),
            (F.min("span.worker") < F.max("span.worker")).alias("contested"),
        )
        .filter("contested")
    )
    return checkpoint(
        skew_join(
            intervals, multi_worker_series, "seriesinstanceuid", "inner"
        ).distinct()
    )


def _join_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Return pairs in which `later` starts during another worker's `earlier` interval.

    This is a binned range join. Each interval covers at most nine cells in a time grid of its own width.
    Each start time is looked up once per grid used by its series, so only nearby intervals are compared,
    regardless of duration. Intervals are first joined to start times aggregated per worker and cell, which
    avoids generating pairs of attempts from the same worker.
    """
    covered_cells = F.sequence(
        _grid_cell_index("span.start"), _grid_cell_index("span.end")
    )
    interval_cells = intervals.withColumn("cell", F.explode(covered_cells)).select(
        *_CELL_JOIN_KEYS, F.col("span").alias("earlier")
    )
    start_cells = (
        intervals.withColumn("width", F.explode("widths"))
        .withColumn("cell", _grid_cell_index("span.start"))
        .select(*_CELL_JOIN_KEYS, "span.worker", F.col("span").alias("later"))
    )
    worker_start_bounds = start_cells.groupBy(*_CELL_JOIN_KEYS, "worker").agg(
        F.min("later.start").alias("first_start"),
        F.max("later.start").alias("last_start"),
    )
    candidates = interval_cells.join(worker_start_bounds, _CELL_JOIN_KEYS).filter(
        (F.col("worker") != F.col("earlier.worker"))
        & (F.col("last_start") >= F.col("earlier.start"))
        & (F.col("first_start") < F.col("earlier.end"))
    )
    return candidates.join(start_cells, [*_CELL_JOIN_KEYS, "worker"]).filter(
        (
            F.struct("earlier.start", "earlier.seq")
            < F.struct("later.start", "later.seq")
        )
        & (F.col("later.start") < F.col("earlier.end"))
    )


def _grid_cell_index(micros_col: str) -> Column:
    return F.call_function(
        "div", F.col(micros_col) - F.pmod(micros_col, "width"), F.col("width")
    )
