"""Streaming jobs over transfer attempts. Attempts are deduplicated across micro-batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scanledger.operators.keyed import union_by_name
from scanledger.operators.link import aggregate_transfer_windows
from scanledger.operators.status import MAX_RETRIES
from scanledger.schemas import (
    DROPPED,
    FINISHED,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
)
from scanledger.scratch import materialize
from scanledger.streaming.job import StreamJob

TRANSFER_WINDOWS_SCHEMA = struct(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    worker=STRING,
    attempts=LONG,
    finished=LONG,
    failed=LONG,
    images=LONG,
)
RETRY_BUDGETS_SCHEMA = struct(
    seriesinstanceuid=STRING,
    dropped=LONG,
    retries_left=INT,
    exhausted_at=TIMESTAMP,
    state=STRING,
    finished=BOOLEAN,
    first_drops=ArrayType(struct(seq=LONG, started_at=TIMESTAMP)),
)


class TransferWindowStream(StreamJob):
    """Maintains transfer volume and failure counts per worker over one-hour sliding windows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.windows = self.table(
            "windows", TRANSFER_WINDOWS_SCHEMA, ["window_start", "worker"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return aggregate_transfer_windows(source)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.amend(batch)

    def result(self) -> DataFrame:
        return self.windows.read()


class RetryBudgetStream(StreamJob):
    """Tracks how many retries each series has used.

    Each series stores its dropped attempt count and only the first `max_retries` such attempts in log order,
    which is enough to determine when its retries were exhausted. This state stays bounded however often it fails.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_retries: int = MAX_RETRIES
    ):
        super().__init__(spark, folder)
        self.max_retries = max_retries
        self.budgets = self.table(
            "budgets", RETRY_BUDGETS_SCHEMA, ["seriesinstanceuid"], indexed=True
        )

    def transform(self, source: DataFrame) -> DataFrame:
        connected_attempts = source.filter(F.col("outcome").isin(DROPPED, FINISHED))
        return connected_attempts.select(
            "seq", "seriesinstanceuid", "started_at", "outcome"
        ).dropDuplicates(["seq"])

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        attempts = materialize(batch, self.spark)
        label = f"batch{batch_id}"
        # Counts are additive, so skip a replayed batch to keep the commit idempotent.
        if not self.budgets.was_last_amended_by(label):
            self.budgets.amend(self._with_state(self._merged(attempts)), label)

    def result(self) -> DataFrame:
        """Return the series with at least one dropped attempt."""
        return (
            self.budgets.read()
            .filter(F.col("dropped") > 0)
            .drop("finished", "first_drops")
        )

    def _merged(self, attempts: DataFrame) -> DataFrame:
        was_dropped = F.col("outcome") == DROPPED
        updates = attempts.select(
            "seriesinstanceuid",
            was_dropped.cast("long").alias("dropped"),
            (~was_dropped).alias("finished"),
            F.when(was_dropped, F.array(F.struct("seq", "started_at"))).alias(
                "first_drops"
            ),
        )
        combined = union_by_name(self.budgets.read_like(attempts), updates)

        counts = combined.groupBy("seriesinstanceuid").agg(
            F.sum("dropped").alias("dropped"), F.bool_or("finished").alias("finished")
        )
        # Spark pushes the rank filter down to each task before the shuffle (window group limit).
        rank = F.row_number().over(
            Window.partitionBy("seriesinstanceuid").orderBy("seq")
        )
        first_drops = (
            combined.select("seriesinstanceuid", F.inline("first_drops"))
            .withColumn("rank", rank)
            .filter(F.col("rank") <= self.max_retries)
            .groupBy("seriesinstanceuid")
            .agg(
                F.sort_array(F.collect_list(F.struct("seq", "started_at"))).alias(
                    "first_drops"
                )
            )
        )
        return counts.join(first_drops, "seriesinstanceuid", "left")

    def _with_state(self, budgets: DataFrame) -> DataFrame:
        is_exhausted = F.col("dropped") >= self.max_retries
        return budgets.withColumns(
            {
                "retries_left": F.greatest(
                    self.max_retries - F.col("dropped"), F.lit(0)
                ).cast("int"),
                "exhausted_at": F.get("first_drops", self.max_retries - 1)[
                    "started_at"
                ],
                "state": F.when(F.col("finished"), "recovered")
                .when(is_exhausted, "exhausted")
                .otherwise("retrying"),
            }
        )
