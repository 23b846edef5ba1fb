"""Download progress metrics for the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.functions.numbers import null_to_zero, percent_complete
from scanledger.functions.text import fill_blank, is_blank
from scanledger.operators.keyed import skew_join, union_by_name
from scanledger.operators.ordered import (
    running_min_after,
    sum_before,
    with_running_aggregates,
)
from scanledger.schemas import COMPLETE, FAILED, IN_PROGRESS

# Reports join series to studies on the scanner's study number. If that number is not unique, a series
# is counted under every matching study; pass "studyinstanceuid" as `study_key` to avoid that.
STUDY_KEY = "studyid"


def is_downloaded() -> Column:
    return F.col("download_status").eqNullSafe(COMPLETE)


def count_study_links(
    patients: DataFrame, studies: DataFrame, study_key: str = STUDY_KEY
) -> DataFrame:
    """Count the studies (`links`) for each catalogued patient and study key."""
    link_counts = studies.groupBy("patient_id", study_key).agg(
        F.count("*").alias("links")
    )
    return link_counts.join(patients, "patient_id", "left_semi")


def compute_download_progress(
    patients: DataFrame,
    studies: DataFrame,
    series: DataFrame,
    study_key: str = STUDY_KEY,
) -> DataFrame:
    """Count total and downloaded series for each patient with at least one series.

    Series are pre-aggregated by study key, so a key shared by many studies does not cause
    join fan-out.
    """
    counts_by_key = series.groupBy(study_key).agg(
        F.count("*").alias("total"), F.count_if(is_downloaded()).alias("done")
    )
    counts_by_patient = (
        skew_join(
            studies.select("patient_id", study_key), counts_by_key, study_key, "inner"
        )
        .groupBy("patient_id")
        .agg(
            F.sum("total").alias("total_series"),
            F.sum("done").alias("series_downloaded"),
        )
    )
    return counts_by_patient.join(patients, "patient_id", "left_semi").withColumn(
        "percentage_downloaded", percent_complete("series_downloaded", "total_series")
    )


def filter_complete_patients(progress: DataFrame) -> DataFrame:
    """Return patients with all series downloaded. Compares counts, since 19,999 of 20,000 rounds to 100.00%."""
    return progress.filter(F.col("series_downloaded") == F.col("total_series")).select(
        "patient_id", "total_series"
    )


def compute_progress_rollup(series: DataFrame) -> DataFrame:
    """Aggregate download and validation state by institution and modality, with subtotals and a grand total."""
    metrics = {
        "total_series": F.count("*"),
        "pending": F.count_if(is_blank("download_status")),
        "in_progress": F.count_if(F.col("download_status") == IN_PROGRESS),
        "downloaded": F.count_if(is_downloaded()),
        "failed_validation": F.count_if(F.col("validation") == FAILED),
        "images_left": null_to_zero(
            F.sum(F.when(~is_downloaded(), F.col("numberofimages")))
        ),
    }
    base_metrics = series.groupBy(
        fill_blank("institutionname").alias("institution"),
        fill_blank("modality").alias("modality"),
    ).agg(*[metric.alias(name) for name, metric in metrics.items()])
    sums = [null_to_zero(F.sum(name)).alias(name) for name in metrics]
    grouping_sets = [["institution", "modality"], ["institution"], ["modality"]]
    totals = union_by_name(
        base_metrics.groupingSets(grouping_sets, *grouping_sets[0]).agg(*sums),
        base_metrics.agg(*sums),
    )

    has_institution = F.col("institution").isNotNull()
    has_modality = F.col("modality").isNotNull()
    scope = (
        F.when(has_institution & has_modality, "pair")
        .when(has_institution, "institution")
        .when(has_modality, "modality")
        .otherwise("all")
    )
    return totals.select(
        scope.alias("scope"),
        "*",
        percent_complete("downloaded", "total_series").alias("percentage_downloaded"),
    )


def compute_daily_backlog(series: DataFrame, events: DataFrame) -> DataFrame:
    """Count added, completed and outstanding series for every day between the first and the last change.

    A series is completed on the day of its first 'complete' event, but not before it was added.
    """
    completions = (
        events.filter(F.col("status") == COMPLETE)
        .groupBy("seriesinstanceuid")
        .agg(F.min("ts").cast("date").alias("reported"))
    )
    added_on = F.col("date_created").cast("date")
    completed_on = F.when(
        F.col("reported").isNotNull(), F.greatest("reported", added_on)
    )
    deltas = series.join(completions, "seriesinstanceuid", "left").select(
        null_to_zero("numberofimages").cast("long").alias("images"),
        F.stack(F.lit(2), added_on, F.lit(1), completed_on, F.lit(-1)).alias(
            "day", "step"
        ),
    )
    daily_deltas = (
        deltas.filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count_if(F.col("step") > 0).alias("added"),
            F.count_if(F.col("step") < 0).alias("completed"),
            F.sum("step").alias("growth"),
            F.sum(F.col("step") * F.col("images")).alias("image_growth"),
        )
    )
    running_totals = with_running_aggregates(
        daily_deltas,
        [],
        ["day"],
        waiting=sum_before("growth"),
        images_waiting=sum_before("image_growth"),
        next_day=running_min_after("day"),
    )
    fill_end_date = F.coalesce(F.date_sub("next_day", 1), "day")
    forward_filled = running_totals.select(
        "*", F.explode(F.sequence("day", fill_end_date)).alias("date")
    )
    has_activity = F.col("date") == F.col("day")
    return forward_filled.select(
        F.col("date").alias("day"),
        F.when(has_activity, F.col("added")).otherwise(0).alias("added"),
        F.when(has_activity, F.col("completed")).otherwise(0).alias("completed"),
        (F.col("waiting") + F.col("growth")).alias("backlog"),
        (F.col("images_waiting") + F.col("image_growth")).alias("backlog_images"),
    )
