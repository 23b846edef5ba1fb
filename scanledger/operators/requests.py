"""Plan remote archive requests for the studies of every catalogued patient and the series of every study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.numbers import null_to_zero
from scanledger.operators.keyed import deduplicate_by_seq, union_by_name
from scanledger.operators.link import MAX_REQUESTS_PER_MINUTE
from scanledger.operators.ordered import running_count_before, with_running_aggregates
from scanledger.operators.records import SUCCESS_STATUS, is_match
from scanledger.schemas import SERIES, STUDY

ANSWERED = "answered"


def get_request_states(
    responses: DataFrame, patients: DataFrame, studies: DataFrame
) -> DataFrame:
    """Return every request the catalog requires, with the `state` of its latest run."""
    expected_requests = union_by_name(
        patients.select(
            F.lit(STUDY).alias("level"), F.col("patient_id").alias("query_key")
        ),
        studies.select(
            F.lit(SERIES).alias("level"), F.col("studyinstanceuid").alias("query_key")
        ),
    )
    runs = (
        deduplicate_by_seq(
            responses.filter(F.col("level").isin(STUDY, SERIES)),
            "level",
            "query_key",
            "run_id",
            "status",
        )
        .groupBy("level", "query_key", "run_id")
        .agg(
            F.bool_or(F.col("status") == SUCCESS_STATUS).alias("succeeded"),
            F.bool_or(~is_match()).alias("closed"),
            F.count_if(is_match()).alias("n_matches"),
        )
    )
    latest_runs = runs.groupBy("level", "query_key").agg(
        F.max("run_id").alias("run_id"),
        F.max_by("closed", "run_id").alias("closed"),
        F.max_by("n_matches", "run_id").alias("n_matches"),
        F.max(F.when(F.col("succeeded"), F.col("run_id"))).alias("last_success_run"),
    )
    state = (
        F.when(F.col("run_id").isNull(), "no_response")
        .when(F.col("run_id") == F.col("last_success_run"), ANSWERED)
        .when(F.col("closed"), "failed")
        .otherwise("cut_short")
    )
    return expected_requests.join(latest_runs, ["level", "query_key"], "left").select(
        *expected_requests.columns,
        state.alias("state"),
        "run_id",
        null_to_zero("n_matches").alias("n_matches"),
        "last_success_run"
    )


def filter_unanswered_requests(states: DataFrame) -> DataFrame:
    """Return the requests that have no response or whose latest run did not complete successfully."""
    return states.filter(F.col("state") != ANSWERED)


def build_request_worklist(
    states: DataFrame, requests_per_minute: int = MAX_REQUESTS_PER_MINUTE
) -> DataFrame:
    """Schedule all requests for the next catalog run, assigning each a zero-based `minute` in which to send it.

    Requests that have gone longest without a success come first, so an interrupted run still makes progress.
    """
    ranked = with_running_aggregates(
        states,
        [],
        ["last_success_run", "level", "query_key"],
        sent_before=running_count_before(),
    )
    minute = F.floor(F.col("sent_before") / requests_per_minute)
    return ranked.select(
        "level", "query_key", "state", "last_success_run", minute.alias("minute")
    )
