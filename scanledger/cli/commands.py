"""CLI command handlers. Rows contain personal data, so they are written to files and never printed."""

import json
import signal
import threading
from collections.abc import Callable
from pathlib import Path

from pyspark.sql.types import StructType

from scanledger import schemas
from scanledger.cli.options import Run
from scanledger.models import descriptions
from scanledger.operators import integrity, requests, worklist
from scanledger.operators.placement import LAYOUTS
from scanledger.plans import (
    archive,
    cycle,
    landing,
    publish,
    regroup,
    restore,
    sync,
    transfer,
    upkeep,
    validate,
)
from scanledger.queries.registry import get_all_queries
from scanledger.sources.database import Database
from scanledger.sources.tables import Versioned, load, save
from scanledger.sources.zips import list_archives
from scanledger.streaming import status
from scanledger.streaming.assembly_line import (
    StreamingPipeline,
    Feeds,
    run_stages_concurrently,
)
from scanledger.streaming.attempts import RetryBudgetStream, TransferWindowStream
from scanledger.streaming.catalog import CatalogSyncStream
from scanledger.streaming.images import SliceCountStream, StoreInstancesStream
from scanledger.streaming.job import StreamJob

Command = Callable[[Run], None]

COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}

RESPONSE_OPTIONS = ("responses", "format")
COHORT_OPTIONS = ("allowlist", "cohort-limit")
INBOX_OPTIONS = ("inbox", "packed")
RETRY_OPTIONS = ("include-stalled", "since-requeue")
SITE_OPTIONS = (
    "catalog",
    *COHORT_OPTIONS,
    "downloads",
    "archives",
    "delimiter",
    "inventory",
    "state",
)
STREAM_OPTIONS = ("source", "state", "every", "files-per-batch", "result")


def command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


@command("source", "output", "quarantine")
def load_responses(run: Run) -> None:
    """Append landed JSON Lines responses to a table and quarantine malformed lines."""
    landing.load_landed_responses(
        run.spark, run.args.source, run.args.output, run.args.quarantine
    )


@command("url", "db-schema", "properties", "connections", "output")
def import_database(run: Run) -> None:
    """Read the catalog from a relational database and write it as an export."""
    properties = (
        json.loads(Path(run.args.properties).read_text("utf-8"))
        if run.args.properties
        else {}
    )
    database = Database(
        run.spark, run.args.url, run.args.db_schema, properties, run.args.connections
    )
    landing.import_catalog_database(database, run.args.output)


@command("data-dir", "catalog")
def init_catalog(run: Run) -> None:
    """Initialize a new catalog from an export."""
    landing.init_catalog(run.spark, run.args.data_dir, run.args.catalog)


@command("catalog", *RESPONSE_OPTIONS, *COHORT_OPTIONS, "now")
def sync_patients(run: Run) -> None:
    """Upsert the cohort's patients."""
    sync.sync_patients(run.catalog(), run.responses(), run.cohort(), run.now())


@command("catalog", *RESPONSE_OPTIONS, "dump", "now")
def sync_studies(run: Run) -> None:
    """Upsert the studies of catalogued patients."""
    sync.sync_studies(run.catalog(), run.responses(), run.args.dump, run.now())


@command("catalog", *RESPONSE_OPTIONS, "tag", "now")
def sync_series(run: Run) -> None:
    """Upsert the series of catalogued studies."""
    sync.sync_series(run.catalog(), run.responses(), run.now(), run.tag_map())


@command("catalog", *RESPONSE_OPTIONS, *COHORT_OPTIONS, "dump", "tag", "now")
def sync_catalog(run: Run) -> None:
    """Upsert patients, then studies, then series."""
    sync.sync_catalog(
        run.catalog(),
        run.responses(),
        run.cohort(),
        run.args.dump,
        run.now(),
        run.tag_map(),
    )


@command("catalog", *RESPONSE_OPTIONS, "per-minute", "output")
def request_worklist(run: Run) -> None:
    """Write the request worklist for the next catalog run, rate-limited per minute."""
    patients, studies, _ = run.catalog().read()
    states = requests.get_request_states(run.responses(), patients, studies)
    save(requests.build_request_worklist(states, run.args.per_minute), run.args.output)


@command("dump", "output")
def diagnose_study_ids(run: Run) -> None:
    """Count occurrences of each study ID in a study dump, most frequent first."""
    sync.diagnose_study_ids(run.spark, run.args.dump, run.args.output)


@command("catalog", "name", "columns", "output")
def scan_catalog(run: Run) -> None:
    """Write the selected columns of a catalog table or view."""
    save(run.catalog().scan(run.args.name, run.args.columns), run.args.output)


@command("catalog", "output")
def check_constraints(run: Run) -> None:
    """Report violations of the catalog's key, referential integrity and length constraints."""
    save(integrity.check_constraints(*run.catalog().read()), run.args.output)


@command("catalog", "requests", "output")
def cascade_delete(run: Run) -> None:
    """Delete patients or studies from the catalog, cascading to their child records."""
    upkeep.cascade_delete(
        run.catalog(),
        load(run.spark, run.args.requests, schemas.DELETE_REQUESTS),
        run.args.output,
    )


@command("catalog", "size", "shards", "output")
def next_download_batch(run: Run) -> None:
    """Write the next batch of pending series as one worklist per worker."""
    pending = worklist.build_download_worklist(*run.catalog().read())
    transfer.write_shards(
        worklist.get_next_download_batch(pending, run.args.size, run.args.shards),
        run.args.output,
    )


@command("catalog", "shards", "output")
def balanced_download_shards(run: Run) -> None:
    """Write all pending series as worklists balanced by image count."""
    pending = worklist.build_download_worklist(*run.catalog().read())
    transfer.write_shards(
        worklist.assign_balanced_shards(pending, run.args.shards), run.args.output
    )


@command(*INBOX_OPTIONS, "downloads", "output")
def store_instances(run: Run) -> None:
    """Store every received image in the download tree."""
    transfer.store_instances(run.inbox(), run.args.downloads, run.args.output)


@command(
    "catalog",
    "attempts",
    *INBOX_OPTIONS,
    "downloads",
    "reports",
    "max-retries",
    *RETRY_OPTIONS,
    "now",
)
def transfer_series(run: Run) -> None:
    """Store the images of pending series and record each transfer's outcome."""
    args = run.args
    inputs = (run.catalog(), run.attempts(), run.inbox())
    retry_options = args.max_retries, args.include_stalled, args.since_requeue
    transfer.transfer_series(
        *inputs, args.downloads, args.reports, run.now(), *retry_options
    )


@command("catalog", "events", "now")
def set_download_status(run: Run) -> None:
    """Apply status events to the series table."""
    transfer.set_download_status(
        run.catalog(),
        load(run.spark, run.args.events, schemas.STATUS_EVENTS),
        run.now(),
    )


@command("catalog", "attempts", *RESPONSE_OPTIONS, "output", "now")
def requeue_series(run: Run) -> None:
    """Requeue series that have stalled, failed or gained images."""
    transfer.requeue_series(
        run.catalog(), run.attempts(), run.responses(), run.args.output, run.now()
    )


@command("source", "output")
def refresh_file_index(run: Run) -> None:
    """Index a directory tree's files and header tags, reading only new and changed files."""
    upkeep.refresh_file_index(run.spark, run.args.source, run.args.output)


@command("catalog", "downloads", "reports", "study-key", "now")
def validate_slices(run: Run) -> None:
    """Validate newly downloaded series against the slices in their folders."""
    validate.validate_slices(
        run.catalog(), run.downloads(), run.args.reports, run.now(), run.args.study_key
    )


@command("catalog", "downloads", "index", "output", "now")
def validate_by_series(run: Run) -> None:
    """Validate newly downloaded series against the UIDs in their images."""
    validate.validate_by_series(
        run.catalog(), run.file_index(), run.args.output, run.now()
    )


@command("source", "syntaxes", "output")
def check_pixel_data(run: Run) -> None:
    """Report images in a directory tree whose pixel data is missing, truncated or too short."""
    validate.check_pixel_data(
        run.spark, run.args.source, run.args.output, run.args.syntaxes
    )


@command("catalog", "downloads", "archives", "delimiter", "output")
def archive_patients(run: Run) -> None:
    """Write a ZIP archive for each complete patient, unless one exists for their current series count."""
    args = run.args
    archive.archive_patients(
        run.catalog(),
        run.downloads(),
        args.archives,
        args.output,
        delimiter=args.delimiter,
    )


@command("archives", "downloads", "delimiter", "reports")
def restore_archives(run: Run) -> None:
    """Rebuild the download tree from each patient's latest intact ZIP archive."""
    args = run.args
    patients = restore.restore_archives(
        run.spark, args.archives, args.downloads, args.reports, args.delimiter
    )
    save(patients, f"{args.reports}/restored_patients")


@command("catalog", "glossary", "output")
def harmonize_descriptions(run: Run) -> None:
    """Write a standard name and search facets for each series description."""
    glossary = (
        load(run.spark, run.args.glossary, schemas.GLOSSARY)
        if run.args.glossary
        else None
    )
    save(
        descriptions.harmonize_descriptions(run.catalog().series.read(), glossary),
        run.args.output,
    )


@command("catalog", "inventory", "study-key", "now")
def publish_inventory(run: Run) -> None:
    """Publish the catalog as a timestamped CSV snapshot."""
    publish.publish_inventory(
        run.catalog(), run.args.inventory, run.now(), study_key=run.args.study_key
    )


@command("catalog", "limit", "study-key", "output")
def cap_inventory(run: Run) -> None:
    """Write the inventory as a single CSV file, capped at the spreadsheet row limit."""
    publish.write_spreadsheet(
        run.catalog(), run.args.output, run.args.limit, run.args.study_key
    )


@command("catalog", "output")
def export_catalog(run: Run) -> None:
    """Export the catalog as plain Parquet tables that the query command can read."""
    publish.export_catalog(run.catalog(), run.args.output)


@command("source", "dest", "layout", "dry-run", "removable", "output")
def regroup_images(run: Run) -> None:
    """Copy images into one folder per patient and series."""
    args, layout = run.args, LAYOUTS[run.args.layout]
    manifest = regroup.regroup_images(
        run.spark, args.source, args.dest, args.output, layout, args.dry_run
    )
    if args.removable and not args.dry_run:
        save(
            regroup.removable_sources(manifest, args.source, args.dest), args.removable
        )


@command(
    *SITE_OPTIONS, *RESPONSE_OPTIONS, "attempts", *INBOX_OPTIONS, *RETRY_OPTIONS, "now"
)
def full_cycle(run: Run) -> None:
    """Sync, transfer, validate, archive and publish. Pass the same --now to resume an interrupted run."""
    inputs = run.site(), run.responses(), run.attempts(), run.inbox()
    cycle.full_cycle(
        *inputs, run.now(), run.args.include_stalled, run.args.since_requeue
    )


@command("catalog", *COHORT_OPTIONS, *STREAM_OPTIONS, "format")
def stream_catalog_sync(run: Run) -> None:
    """Upsert incoming responses into the catalog."""
    _run_stream(
        run,
        CatalogSyncStream(run.catalog(), run.cohort(), run.args.state),
        schemas.RESPONSES,
    )


@command("catalog", *STREAM_OPTIONS)
def stream_download_status(run: Run) -> None:
    """Apply incoming status events to the series table."""
    _run_stream(
        run,
        status.DownloadStatusStream(run.catalog(), run.args.state),
        schemas.STATUS_EVENTS,
    )


@command("catalog", *STREAM_OPTIONS)
def stream_download_progress(run: Run) -> None:
    """Update per-patient download progress from incoming status events."""
    _run_stream(
        run,
        status.DownloadProgressStream(run.catalog(), run.args.state),
        schemas.STATUS_EVENTS,
    )


@command("catalog", "archives", "delimiter", *STREAM_OPTIONS)
def stream_archives_due(run: Run) -> None:
    """Report each archive as due once, when incoming status events mark its patient complete."""
    existing_archives = list_archives(run.spark, run.args.archives)
    job = status.ArchivesDueStream(
        run.catalog(), existing_archives, run.args.state, run.args.delimiter
    )
    _run_stream(run, job, schemas.STATUS_EVENTS)


@command(*STREAM_OPTIONS)
def stream_transfer_timeouts(run: Run) -> None:
    """Match transfer starts to completions in incoming status events."""
    _run_stream(
        run,
        status.TransferTimeoutStream(run.spark, run.args.state),
        schemas.STATUS_EVENTS,
    )


@command("max-retries", *STREAM_OPTIONS)
def stream_retry_budget(run: Run) -> None:
    """Track retry budget usage from incoming transfer attempts."""
    _run_stream(
        run,
        RetryBudgetStream(run.spark, run.args.state, run.args.max_retries),
        schemas.TRANSFER_ATTEMPTS,
    )


@command(*STREAM_OPTIONS)
def stream_transfer_windows(run: Run) -> None:
    """Count incoming transfer attempts per worker over a one-hour sliding window."""
    _run_stream(
        run, TransferWindowStream(run.spark, run.args.state), schemas.TRANSFER_ATTEMPTS
    )


@command("downloads", *STREAM_OPTIONS, "loose")
def stream_store_instances(run: Run) -> None:
    """Store incoming images in the download tree."""
    args = run.args
    job = StoreInstancesStream(run.spark, args.downloads, args.state)
    if args.loose:
        run_stages_concurrently(
            {"images": lambda: job.take_in(args.source)},
            _create_stop_event(run),
            args.every,
        )
        _write_result(run, job)
    else:
        _run_stream(run, job, schemas.INBOX_FILES)


@command("catalog", *STREAM_OPTIONS)
def stream_slice_counts(run: Run) -> None:
    """Count slices per series from incoming file index rows."""
    _run_stream(
        run, SliceCountStream(run.catalog(), run.args.state), schemas.FILE_INDEX
    )


@command(
    *SITE_OPTIONS,
    *RESPONSE_OPTIONS,
    "events",
    "inbox",
    "loose",
    "every",
    "files-per-batch",
)
def concurrent_stages(run: Run) -> None:
    """Run catalog sync, transfer and archiving concurrently on incoming files until SIGTERM or SIGINT."""
    args = run.args
    input_streams = Feeds(
        responses=run.landing(args.responses, schemas.RESPONSES),
        events=run.landing(args.events, schemas.STATUS_EVENTS),
        inbox=(
            args.inbox if args.loose else run.landing(args.inbox, schemas.INBOX_FILES)
        ),
    )
    StreamingPipeline(run.site(), input_streams).run(
        _create_stop_event(run), args.every
    )


@command("name", "data-dir", "output")
def query(run: Run) -> None:
    """Run a named query from scanledger.queries on an export."""
    queries = get_all_queries()
    if run.args.name not in queries:
        raise SystemExit(f"unknown query; choose from {', '.join(sorted(queries))}")
    save(queries[run.args.name](run.spark, run.args.data_dir), run.args.output)


@command("source")
def list_superseded(run: Run) -> None:
    """Print the paths of superseded table versions, report versions or inventory snapshots."""
    old_versions = Versioned(run.spark, run.args.source).superseded_folders()
    for path in old_versions + publish.list_snapshots(run.spark, run.args.source)[:-1]:
        print(path)


def _run_stream(run: Run, job: StreamJob, schema: StructType) -> None:
    source = run.landing(run.args.source, schema)
    job.start(
        source, f"{run.args.every} seconds" if run.args.every else None
    ).awaitTermination()
    _write_result(run, job)


def _write_result(run: Run, job: StreamJob) -> None:
    if run.args.result:
        save(job.result(), run.args.result)


def _create_stop_event(run: Run) -> threading.Event | None:
    """Return an event that is set on SIGTERM or SIGINT, or None if --every was not given."""
    if run.args.every is None:
        return None
    stop_event = threading.Event()
    for signum in (signal.SIGTERM, signal.SIGINT):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event
