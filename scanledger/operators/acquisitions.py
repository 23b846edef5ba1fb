"""Research views of the catalog: visits, protocols, doses and calibration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.numbers import finite_or_null, null_to_zero
from scanledger.functions.text import fill_blank, blank_to_null, is_not_blank
from scanledger.operators.keyed import flag_members
from scanledger.operators.ordered import (
    running_count_before,
    running_max_before,
    running_min_before,
    running_sum_after,
    sum_before,
    with_running_aggregates,
)
from scanledger.operators.progress import is_downloaded

# Matches the dose-length product (DLP) that scanners write into the dose comment.
DOSE_PATTERN = r"DLP=([0-9]+(?:\.[0-9]+)?)"


def get_phantom_ids(allowlist: DataFrame) -> DataFrame:
    """Return the patient IDs assigned to phantoms (calibration objects)."""
    return allowlist.filter(F.col("reason") == "phantom").select("patient_id")


def compute_follow_up_intervals(
    patients: DataFrame, studies: DataFrame, series: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Number each non-phantom patient's dated studies as visits, with intervals in days and download status."""
    human_patients = patients.join(
        get_phantom_ids(allowlist), "patient_id", "left_anti"
    )
    dated_studies = (
        studies.filter(F.col("study_datetime").isNotNull())
        .join(human_patients, "patient_id", "left_semi")
        .select("studyinstanceuid", "patient_id", "study_datetime")
    )
    study_date = F.col("study_datetime").cast("date")
    visits = with_running_aggregates(
        dated_studies,
        ["patient_id"],
        ["study_datetime", "studyinstanceuid"],
        earlier_visits=running_count_before(),
        previous_day=running_max_before(study_date),
        first_day=running_min_before(study_date),
    )
    series_stats = series.groupBy("studyinstanceuid").agg(
        F.count("*").alias("total_series"), F.bool_and(is_downloaded()).alias("ready")
    )
    return visits.join(series_stats, "studyinstanceuid", "left").select(
        *dated_studies.columns,
        (F.col("earlier_visits") + 1).cast("int").alias("visit"),
        F.datediff(study_date, "previous_day").alias("days_since_previous"),
        null_to_zero(F.datediff(study_date, "first_day")).alias("days_since_first"),
        null_to_zero("total_series").alias("total_series"),
        F.col("ready").eqNullSafe(True).alias("ready"),
    )


def summarize_protocols(series: DataFrame) -> DataFrame:
    """Summarize the actual acquisition parameters of each CT protocol by institution and year."""
    group_cols = ["institution", "protocol", "scan_year"]
    scans = _filter_dated_ct_series(series).select(
        fill_blank("institutionname").alias("institution"),
        fill_blank("protocol_name").alias("protocol"),
        F.year("series_datetime").alias("scan_year"),
        "studyinstanceuid",
        finite_or_null("slice_thickness").alias("thickness"),
        finite_or_null("kvp").alias("kvp"),
        F.col("convolution_kernel").alias("kernel"),
    )
    protocol_stats = scans.groupBy(*group_cols).agg(
        F.count("*").alias("n_series"),
        F.count_distinct("studyinstanceuid").alias("n_studies"),
        F.min("thickness").alias("min_thickness"),
        F.max("thickness").alias("max_thickness"),
        F.avg("kvp").alias("mean_kvp"),
    )
    top_kernels = (
        scans.filter(is_not_blank("kernel"))
        .groupBy(*group_cols, "kernel")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.min_by("kernel", F.struct(-F.col("count"), "kernel")).alias("top_kernel")
        )
    )
    medians = exact_median(scans, group_cols, "thickness").withColumnRenamed(
        "median", "median_thickness"
    )
    thickness_cols = ["min_thickness", "median_thickness", "max_thickness"]
    return (
        protocol_stats.join(medians, group_cols, "left")
        .join(top_kernels, group_cols, "left")
        .select(
            *group_cols,
            "n_series",
            "n_studies",
            *thickness_cols,
            "mean_kvp",
            "top_kernel",
        )
    )


def exact_median(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of the non-null values in each group.

    Uses a distributed histogram because Spark's `median` buffers a group's values in a single task.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    cumulative = with_running_aggregates(
        histogram,
        group_cols,
        [value_col],
        below=sum_before("count"),
        above=running_sum_after("count"),
    )
    is_median_bin = F.abs(F.col("below") - F.col("above")) <= F.col("count")
    return (
        cumulative.filter(is_median_bin)
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"))
    )


def compute_patient_dose_totals(
    patients: DataFrame, studies: DataFrame, series: DataFrame
) -> DataFrame:
    """Aggregate dose-length products per patient.

    Multiple series in a study report the same exposure, so each study contributes its maximum dose. Totals
    are rounded to nine decimal places so they do not depend on the summation order across tasks.
    """
    dose = blank_to_null(
        F.regexp_extract("comments_on_radiation_dose", DOSE_PATTERN, 1)
    ).cast("double")
    study_doses = series.groupBy("studyinstanceuid").agg(F.max(dose).alias("dose"))
    return (
        studies.join(study_doses, "studyinstanceuid", "left")
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("n_studies"),
            F.count("dose").alias("n_with_dose"),
            F.round(F.sum("dose"), 9).alias("total_dlp"),
            F.max("dose").alias("max_dlp"),
        )
        .join(patients, "patient_id", "left_semi")
    )


def match_latest_phantom_scan(
    series: DataFrame, studies: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """As-of join each patient CT series to its institution's latest phantom scan at or before it.

    A running maximum over all of an institution's scans avoids joining each series to every phantom scan.
    """
    study_patients = studies.filter(F.col("patient_id").isNotNull()).select(
        "studyinstanceuid", "patient_id"
    )
    scans = (
        _filter_dated_ct_series(series)
        .filter(is_not_blank("institutionname"))
        .join(
            flag_members(
                study_patients, "patient_id", get_phantom_ids(allowlist), "is_phantom"
            ),
            "studyinstanceuid",
        )
        .withColumn("is_person", ~F.col("is_phantom"))
        .select(
            "institutionname",
            "series_datetime",
            "seriesinstanceuid",
            "patient_id",
            "is_person",
        )
    )
    phantom_scan = F.when(
        ~F.col("is_person"), F.struct("series_datetime", "seriesinstanceuid")
    )
    order_cols = [
        "series_datetime",
        "is_person",
        "seriesinstanceuid",
    ]  # Phantoms sort first on timestamp ties.
    timeline = with_running_aggregates(
        scans, ["institutionname"], order_cols, phantom=running_max_before(phantom_scan)
    )
    phantom_datetime = F.col("phantom.series_datetime")
    return timeline.filter("is_person").select(
        "seriesinstanceuid",
        "patient_id",
        F.col("phantom.seriesinstanceuid").alias("phantom_uid"),
        phantom_datetime.alias("phantom_datetime"),
        F.datediff(
            F.col("series_datetime").cast("date"), phantom_datetime.cast("date")
        ).alias("age_days"),
    )


def _filter_dated_ct_series(series: DataFrame) -> DataFrame:
    return series.filter(
        (F.col("modality") == "CT") & F.col("series_datetime").isNotNull()
    )
