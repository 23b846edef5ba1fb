"""Run catalog sync, transfer and archiving as concurrent stages that stop and restart independently.

The stages share tables but need no locks: each table is written by a single stage, and the others read its
latest committed version.
"""

import logging
import threading
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.operators.archives import WRITTEN, archives_due, files_of_patients
from scanledger.operators.progress import (
    filter_complete_patients,
    compute_download_progress,
)
from scanledger.operators.status import apply_statuses, overlay_statuses
from scanledger.plans.archive import list_existing_archives, write_archives
from scanledger.plans.site import Site
from scanledger.schemas import ARCHIVE_FILES, LONG, STATUS_EVENTS, STRING, struct
from scanledger.scratch import materialize, scratch_scope
from scanledger.sources.locations import Location
from scanledger.sources.tables import Table
from scanledger.streaming.catalog import CatalogSyncStream
from scanledger.streaming.images import StoreInstancesStream
from scanledger.streaming.job import Clock
from scanledger.streaming.status import LatestEventStream

log = logging.getLogger(__name__)

ARCHIVED_SCHEMA = struct(
    archive_name=STRING,
    patient_id=STRING,
    total_series=LONG,
    outcome=STRING,
    n_files=LONG,
    arrivals=LONG,
)


@dataclass(frozen=True)
class Feeds:
    """Input streams landed by external clients: responses, status events and received files.

    `inbox` is a stream of packed files, or the path of a directory where individual files arrive.
    """

    responses: DataFrame
    events: DataFrame
    inbox: DataFrame | str


class StreamingPipeline:
    """A three-stage pipeline for one catalog and site. Each *pass* of a stage processes all of its pending input."""

    def __init__(self, site: Site, feeds: Feeds, clock: Clock = datetime.now):
        self.site = site
        self.feeds = feeds
        self.clock = clock
        self.catalog = site.catalog
        self.spark = spark = site.catalog.spark
        self.responses = CatalogSyncStream(
            site.catalog, site.cohort, f"{site.state}/responses", clock
        )
        self.images = StoreInstancesStream(
            spark, site.downloads.root, f"{site.state}/images"
        )
        self.events = LatestEventStream(spark, f"{site.state}/events")
        self.recorded = Table(
            spark, f"{site.state}/recorded_events", STATUS_EVENTS, ["seriesinstanceuid"]
        )
        self.earlier_archives = Table(
            spark, f"{site.state}/earlier_archives", ARCHIVE_FILES
        )
        self.archived = Table(
            spark, f"{site.state}/archived", ARCHIVED_SCHEMA, ["archive_name"]
        )

    def run(
        self, stop: threading.Event | None = None, pause: float = 60.0
    ) -> DataFrame:
        """Run the stages concurrently, waiting `pause` seconds between passes, until `stop` is set (once if None).

        Downstream stages then run a final catch-up pass. Returns the `report`.
        """
        stages = {
            "catalog": self.catalog_pass,
            "transfer": self.transfer_pass,
            "archive": self.archive_pass,
        }
        run_stages_concurrently(stages, stop, pause)
        run_stages_concurrently(
            {"catalog": self.record_statuses, "archive": self.archive_pass}
        )
        return self.report()

    def catalog_pass(self) -> None:
        self.responses.start(self.feeds.responses).awaitTermination()
        self.record_statuses()

    def transfer_pass(self) -> None:
        """Ingest images before status events, so a completion event is not visible before the images that landed with it."""
        if isinstance(self.feeds.inbox, str):
            self.images.take_in(self.feeds.inbox)
        else:
            self.images.start(self.feeds.inbox).awaitTermination()
        self.events.start(self.feeds.events).awaitTermination()

    def record_statuses(self) -> None:
        """Apply each series' latest event to the series table as soon as the series is in the catalog.

        Each event is applied only once, so a requeued series stays queued.
        """
        with scratch_scope(self.spark):
            series = self.catalog.series.read()
            pending_events = materialize(
                self._unrecorded_events().join(series, "seriesinstanceuid", "left_semi")
            )
            if not pending_events.isEmpty():
                self.catalog.series.amend(
                    apply_statuses(series, pending_events, self.clock()).filter(
                        "updated"
                    )
                )
                self.recorded.amend(pending_events)

    def archive_pass(self) -> None:
        """Write zip archives for patients whose downloads are complete.

        Failed archives are retried, and those written by this pipeline are rebuilt if images have arrived since.
        """
        site = self.site
        with scratch_scope(self.spark):
            if not self.earlier_archives.is_written():
                Location(self.spark, site.downloads.root).make_folder()
                self.earlier_archives.replace(
                    list_existing_archives(self.spark, site.archives, site.shipped)
                )
            archive_states = archives_due(
                filter_complete_patients(self._progress()),
                self.earlier_archives.read(),
                site.delimiter,
            )
            candidates = self._with_arrivals(materialize(archive_states.filter("due")))
            pending_archives = materialize(
                candidates.join(
                    self._written(), ["archive_name", "arrivals"], "left_anti"
                )
            )
            if not pending_archives.isEmpty():
                self.archived.amend(
                    write_archives(pending_archives, site.downloads, site.archives)
                )

    def report(self) -> DataFrame:
        """Return each patient's progress and, for complete patients, the current archive if this pipeline wrote it."""
        archives = self._written().select(
            "patient_id",
            "total_series",
            F.col("total_series").alias("series_downloaded"),
            "archive_name",
            F.col("n_files").alias("archived_files"),
        )
        return self._progress().join(
            archives, ["patient_id", "total_series", "series_downloaded"], "left"
        )

    def _written(self) -> DataFrame:
        return self.archived.read().filter(F.col("outcome") == WRITTEN)

    def _unrecorded_events(self) -> DataFrame:
        recorded = self.recorded.read()
        return self.events.result().join(
            recorded, ["seriesinstanceuid", "seq"], "left_anti"
        )

    def _progress(self) -> DataFrame:
        """Compute download progress from the catalog and pending events. Events are read first so none are missed."""
        pending_events = self._unrecorded_events()
        patients, studies, series = self.catalog.read()
        return compute_download_progress(
            patients, studies, overlay_statuses(series, pending_events)
        )

    def _with_arrivals(self, patients: DataFrame) -> DataFrame:
        """Add `arrivals`, a fingerprint of the images that this pipeline has stored for the patient."""
        stored_images = self.images.result()
        files = stored_images.select(
            F.col("dest").alias("path"), F.lit(False).alias("is_dir"), "dest_md5"
        )
        fingerprints = (
            files_of_patients(files, patients)
            .groupBy("patient_id")
            .agg(F.bit_xor(F.xxhash64("path", "dest_md5")).alias("arrivals"))
        )
        return patients.join(fingerprints, "patient_id", "left").fillna({"arrivals": 0})


def run_stages_concurrently(
    stages: Mapping[str, Callable[[], None]],
    stop: threading.Event | None = None,
    pause: float = 0.0,
    restart_delays: tuple[float, ...] = (1.0, 5.0, 30.0),
) -> None:
    """Run each stage in its own thread at least once, repeating until `stop` is set if one is given.

    A failed pass is retried with the backoff in `restart_delays`, in seconds. A stage that exhausts its
    retries exits without stopping the others, and its error is raised once they have finished.
    """

    def run_with_retries(name: str) -> None:
        for delay in restart_delays:
            try:
                return stages[name]()
            except Exception as exc:
                log.warning(
                    "stage %s failed with %s; restarting in %s s",
                    name,
                    type(exc).__name__,
                    delay,
                )
                time.sleep(delay)
        return stages[name]()

    def run_until_stopped(name: str) -> None:
        run_with_retries(name)
        while stop is not None and not stop.wait(pause):
            run_with_retries(name)

    with ThreadPoolExecutor(len(stages)) as pool:
        futures = {name: pool.submit(run_until_stopped, name) for name in stages}
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(
            f"stages gave up: {', '.join(failures)}", list(failures.values())
        )
