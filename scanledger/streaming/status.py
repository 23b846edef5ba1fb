"""Streaming jobs that process worker status events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from scanledger.functions.names import DELIMITER
from scanledger.functions.times import timestamp_literal
from scanledger.operators.archives import archives_due
from scanledger.operators.keyed import hint_shuffle_join, skew_join
from scanledger.operators.progress import filter_complete_patients
from scanledger.operators.status import (
    NETWORK_TIMEOUT,
    get_latest_events,
    detect_transfer_timeouts,
    overlay_statuses,
)
from scanledger.schemas import (
    COMPLETE,
    DOUBLE,
    BOOLEAN,
    LONG,
    STATUS_EVENTS,
    STRING,
    TIMESTAMP,
    struct,
)
from scanledger.scratch import materialize
from scanledger.sources.catalog import Catalog
from scanledger.sources.tables import save
from scanledger.streaming.job import Clock, StreamJob
from scanledger.streaming.owners import (
    CatalogLinkIndex,
    compute_progress_without_broadcast,
)

PROGRESS_SCHEMA = struct(
    patient_id=STRING,
    total_series=LONG,
    series_downloaded=LONG,
    percentage_downloaded=DecimalType(5, 2),
)
COMPLETIONS_SCHEMA = struct(seriesinstanceuid=STRING, status=STRING)
NOTIFICATIONS_SCHEMA = struct(
    patient_id=STRING, total_series=LONG, archive_name=STRING, by_events=BOOLEAN
)
TRANSFER_PAIRS_SCHEMA = struct(
    start_seq=LONG,
    seriesinstanceuid=STRING,
    started_at=TIMESTAMP,
    completed_at=TIMESTAMP,
    wait_seconds=DOUBLE,
    timed_out=BOOLEAN,
)


class LatestEventStream(StreamJob):
    """Tracks the latest event for each series, with one state row per series."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = self.table(
            "latest_events", STATUS_EVENTS, ["seriesinstanceuid"], indexed=True
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return get_latest_events(source)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self.latest.amend(batch)

    def result(self) -> DataFrame:
        return self.latest.read()


class DownloadStatusStream(LatestEventStream):
    """Keeps `download_status` in the series table up to date. Each micro-batch reads only its own events."""

    def __init__(self, catalog: Catalog, folder: str, clock: Clock = datetime.now):
        super().__init__(catalog.spark, folder)
        self.series = catalog.series
        self.clock = clock

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        changed = self.latest.amend(batch).withColumnRenamed(
            "status", "download_status"
        )
        self.series.set_statuses(
            changed.withColumn("date_modified", timestamp_literal(self.clock()))
        )

    def result(self) -> DataFrame:
        """Return each series' status with the timestamp and `seq` of the event that set it."""
        events = self.latest.read().withColumnsRenamed(
            {"ts": "status_ts", "seq": "status_seq"}
        )
        joined = self.series.read().join(events, "seriesinstanceuid", "left")
        return joined.select(
            "seriesinstanceuid", "download_status", "status_ts", "status_seq"
        )


class DownloadProgressStream(LatestEventStream):
    """Maintains a per-patient progress table, recomputing only the patients affected by each micro-batch."""

    def __init__(self, catalog: Catalog, folder: str):
        super().__init__(catalog.spark, folder)
        self.owners = CatalogLinkIndex(catalog, f"{folder}/owners")
        self.progress = self.table("progress", PROGRESS_SCHEMA, ["patient_id"])

    def prepare(self) -> None:
        self.owners.follow_catalog(self._count_everyone)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        changed = self.latest.amend(batch)
        self.owners.follow_catalog(self._count_everyone)
        self.progress.amend(self.owners.progress_of_owners(changed, self.latest))

    def result(self) -> DataFrame:
        return self.progress.read()

    def _count_everyone(
        self, patients: DataFrame, studies: DataFrame, series: DataFrame
    ) -> None:
        current_series = overlay_statuses(series, hint_shuffle_join(self.latest.read()))
        save(
            compute_progress_without_broadcast(patients, studies, current_series),
            self.progress.path,
        )


class ArchivesDueStream(StreamJob):
    """Emits one notification per archive, in the micro-batch that completes the patient's downloads.

    Completions are never retracted.
    """

    def __init__(
        self,
        catalog: Catalog,
        archives: DataFrame,
        folder: str,
        delimiter: str = DELIMITER,
    ):
        super().__init__(catalog.spark, folder)
        self.owners = CatalogLinkIndex(catalog, f"{folder}/owners")
        self.archives = archives
        self.delimiter = delimiter
        self.completed = self.table(
            "completed_series", COMPLETIONS_SCHEMA, ["seriesinstanceuid"], indexed=True
        )
        self.announcements = self.table(
            "announcements", NOTIFICATIONS_SCHEMA, ["archive_name"], indexed=True
        )

    def prepare(self) -> None:
        self.owners.follow_catalog(self._announce_everyone)

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            source.filter(F.col("status") == COMPLETE)
            .groupBy(*COMPLETIONS_SCHEMA.names)
            .count()
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        changed = self.completed.amend(batch)
        self.owners.follow_catalog(self._announce_everyone)
        self._announce(
            self.owners.progress_of_owners(changed, self.completed), by_events=True
        )

    def result(self) -> DataFrame:
        return self.announcements.read()

    def _announce_everyone(
        self, patients: DataFrame, studies: DataFrame, series: DataFrame
    ) -> None:
        """Emit notifications for patients already complete, based on the catalog alone or with the events so far."""
        self._announce(
            compute_progress_without_broadcast(patients, studies, series),
            by_events=False,
        )
        if self.completed.is_written():
            current_series = overlay_statuses(
                series, hint_shuffle_join(self.completed.read())
            )
            self._announce(
                compute_progress_without_broadcast(patients, studies, current_series),
                by_events=True,
            )

    def _announce(self, progress: DataFrame, by_events: bool) -> None:
        complete_patients = materialize(filter_complete_patients(progress))
        if complete_patients.isEmpty():
            return
        due_archives = archives_due(
            complete_patients, hint_shuffle_join(self.archives), self.delimiter
        ).filter("due")
        newly_due = due_archives.join(
            self.announcements.read_like(due_archives, as_lookup=True),
            "archive_name",
            "left_anti",
        )
        self.announcements.amend(
            newly_due.withColumn("by_events", F.lit(by_events)).select(
                *NOTIFICATIONS_SCHEMA.names
            )
        )


class TransferTimeoutStream(StreamJob):
    """Matches transfer start events to their completion events.

    A start is marked as timed out until its completion arrives, however late. A stream-stream outer join could not
    update that result, so each micro-batch reprocesses the affected time range of each series' event log.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = NETWORK_TIMEOUT
    ):
        super().__init__(spark, folder)
        self.timeout = timeout
        self.log = self.table(
            "events", STATUS_EVENTS, ["seriesinstanceuid", "seq"], indexed=True
        )
        self.pairs = self.table("pairs", TRANSFER_PAIRS_SCHEMA, ["start_seq"])

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        new_events = self.log.amend(batch.select(*STATUS_EVENTS.names).distinct())
        time_ranges = new_events.groupBy("seriesinstanceuid").agg(
            (F.min("ts") - self.timeout).alias("first_start"),
            F.max("ts").alias("last_start"),
        )
        events_in_range = skew_join(
            self.log.read_like(new_events), time_ranges, "seriesinstanceuid", "inner"
        ).filter(
            F.col("ts").between(
                F.col("first_start"), F.col("last_start") + self.timeout
            )
            & ((F.col("status") == COMPLETE) | (F.col("ts") <= F.col("last_start")))
        )
        self.pairs.amend(detect_transfer_timeouts(events_in_range, self.timeout))

    def result(self) -> DataFrame:
        return self.pairs.read()
