"""Shared CLI options and the run context that resolves them to tables and settings."""

import argparse
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scanledger import schemas
from scanledger.functions.names import DELIMITER
from scanledger.operators.cohort import COHORT_LIMIT, Cohort
from scanledger.operators.inventory import SPREADSHEET_ROWS
from scanledger.operators.link import MAX_REQUESTS_PER_MINUTE
from scanledger.operators.placement import LAYOUTS
from scanledger.operators.progress import STUDY_KEY
from scanledger.operators.records import ACQUISITION_TAGS, Tag, TagMap
from scanledger.operators.status import MAX_RETRIES
from scanledger.operators.worklist import BATCH_SIZE, DEFAULT_NUM_SHARDS
from scanledger.plans.cycle import Site
from scanledger.plans.upkeep import refresh_file_index
from scanledger.sources.catalog import Catalog
from scanledger.sources.dicom import COMPRESSED_SYNTAXES, UNCOMPRESSED_SYNTAXES
from scanledger.sources.downloads import DownloadTree
from scanledger.sources.listing import list_inbox
from scanledger.sources.responses import FORMATS, read_responses
from scanledger.sources.tables import load
from scanledger.sources.trees import index_tree
from scanledger.streaming.feeds import read_parquet_stream, read_response_json_stream


def _parse_tag_option(text: str) -> tuple[str, Tag]:
    column, _, key = text.partition("=")
    if column not in ACQUISITION_TAGS or not key:
        raise argparse.ArgumentTypeError(
            f"expected COLUMN=TAG with a column out of {', '.join(ACQUISITION_TAGS)}"
        )
    return column, ACQUISITION_TAGS[column]._replace(key=key)


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("expected a number from 1")
    return int(text)


# An option without a default is required.
OPTIONS = {
    "catalog": {"help": "folder of the catalog tables"},
    "now": {
        "help": "ISO time to stamp rows with (default: the clock)",
        "type": datetime.fromisoformat,
        "default": None,
    },
    "responses": {"help": "landed responses of the remote archive"},
    "format": {
        "help": "format of the landed responses",
        "choices": FORMATS,
        "default": "parquet",
    },
    "allowlist": {
        "help": "Parquet table of patient ids admitted by hand",
        "default": None,
    },
    "cohort-limit": {
        "help": "cohort numbers lie below this",
        "type": int,
        "default": COHORT_LIMIT,
    },
    "tag": {
        "help": "COLUMN=TAG: read a column from another tag",
        "type": _parse_tag_option,
        "action": "append",
        "default": [],
    },
    "study-key": {
        "help": "what links series to studies",
        "choices": (STUDY_KEY, "studyinstanceuid"),
        "default": STUDY_KEY,
    },
    "per-minute": {
        "help": "most requests per minute",
        "type": _parse_positive_int,
        "default": MAX_REQUESTS_PER_MINUTE,
    },
    "dump": {"help": "CSV dump of the study batch"},
    "quarantine": {"help": "table of broken lines"},
    "attempts": {"help": "Parquet log of transfer attempts"},
    "events": {"help": "Parquet log of status events"},
    "requests": {"help": "Parquet table of delete requests"},
    "max-retries": {
        "help": "dropped attempts that a series may have",
        "type": _parse_positive_int,
        "default": MAX_RETRIES,
    },
    "include-stalled": {
        "help": "also take up series left in progress",
        "action": "store_true",
        "default": False,
    },
    "since-requeue": {
        "help": "ignore attempts from before a requeue",
        "action": "store_true",
        "default": False,
    },
    "size": {
        "help": "series per batch",
        "type": _parse_positive_int,
        "default": BATCH_SIZE,
    },
    "shards": {
        "help": "number of workers",
        "type": _parse_positive_int,
        "default": DEFAULT_NUM_SHARDS,
    },
    "inbox": {"help": "received image files"},
    "packed": {
        "help": "the inbox is a Parquet table of files, not a tree",
        "action": "store_true",
        "default": False,
    },
    "loose": {
        "help": "images land as files of a tree, not in Parquet",
        "action": "store_true",
        "default": False,
    },
    "accept-compressed": {
        "help": "also read headers of compressed images",
        "action": "store_true",
        "default": False,
    },
    "syntaxes": {
        "help": "accepted transfer syntaxes",
        "nargs": "+",
        "default": UNCOMPRESSED_SYNTAXES + COMPRESSED_SYNTAXES,
    },
    "glossary": {
        "help": "Parquet table of term, facet and meaning (default: the built-in one)",
        "default": None,
    },
    "downloads": {"help": "root of the download tree"},
    "index": {
        "help": "index of the download tree to keep, so that only new files are opened",
        "default": None,
    },
    "archives": {"help": "folder of the patient zips"},
    "delimiter": {
        "help": "text between patient id and series count in zip names",
        "default": DELIMITER,
    },
    "inventory": {"help": "folder of the inventory snapshots"},
    "limit": {
        "help": "most rows to write",
        "type": _parse_positive_int,
        "default": SPREADSHEET_ROWS,
    },
    "source": {"help": "folder to read"},
    "dest": {"help": "root of the regrouped tree"},
    "layout": {"help": "naming rule", "choices": list(LAYOUTS), "default": "lenient"},
    "dry-run": {
        "help": "only write the plan",
        "action": "store_true",
        "default": False,
    },
    "removable": {
        "help": "table to list the sources in that are safe to remove",
        "default": None,
    },
    "reports": {"help": "folder for the run's reports"},
    "state": {"help": "folder for checkpoints, indexes and reports"},
    "output": {"help": "where to write the result"},
    "name": {"help": "name of the table, view or query"},
    "columns": {"help": "the columns to keep", "nargs": "+", "default": ["*"]},
    "data-dir": {"help": "export with one <table>.parquet per table"},
    "url": {"help": "JDBC URL"},
    "db-schema": {"help": "schema that holds the catalog tables", "default": None},
    "properties": {
        "help": "local JSON file of connection properties, such as user and password",
        "default": None,
    },
    "connections": {
        "help": "parallel connections",
        "type": _parse_positive_int,
        "default": 8,
    },
    "every": {
        "help": "keep running, with so many seconds between batches",
        "type": _parse_positive_int,
        "default": None,
    },
    "result": {
        "help": "where to write the whole result when the stream ends",
        "default": None,
    },
    "files-per-batch": {
        "help": "most landed files per batch",
        "type": _parse_positive_int,
        "default": None,
    },
}


def add_options(parser: argparse.ArgumentParser, names: Sequence[str]) -> None:
    for name in names:
        parser.add_argument(
            f"--{name}", required="default" not in OPTIONS[name], **OPTIONS[name]
        )


@dataclass(frozen=True)
class Run:
    """Spark session and parsed arguments for one invocation, with accessors for the resources they specify."""

    spark: SparkSession
    args: argparse.Namespace

    def now(self) -> datetime:
        return self.args.now or datetime.now()

    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.args.catalog)

    def site(self) -> Site:
        folders = self.args.archives, self.args.inventory, self.args.state
        return Site(
            self.catalog(),
            self.downloads(),
            *folders,
            self.cohort(),
            self.args.delimiter,
        )

    def downloads(self) -> DownloadTree:
        return DownloadTree(self.args.downloads)

    def cohort(self) -> Cohort:
        allowlist = (
            load(self.spark, self.args.allowlist, schemas.COHORT_ALLOWLIST)
            if self.args.allowlist
            else None
        )
        return Cohort(allowlist, self.args.cohort_limit)

    def tag_map(self) -> TagMap:
        return {**ACQUISITION_TAGS, **dict(self.args.tag)}

    def responses(self) -> DataFrame:
        return read_responses(self.spark, self.args.responses, self.args.format)

    def attempts(self) -> DataFrame:
        return load(self.spark, self.args.attempts, schemas.TRANSFER_ATTEMPTS)

    def inbox(self) -> DataFrame:
        if self.args.packed:
            return load(self.spark, self.args.inbox, schemas.INBOX_FILES)
        return list_inbox(self.spark, self.args.inbox)

    def landing(self, folder: str, schema: StructType) -> DataFrame:
        """Read a landing folder as a stream. Responses use --format; all other inputs are Parquet."""
        if schema is schemas.RESPONSES and self.args.format == "json":
            return read_response_json_stream(
                self.spark, folder, self.args.files_per_batch
            )
        return read_parquet_stream(
            self.spark, folder, schema, self.args.files_per_batch
        )

    def file_index(self) -> DataFrame:
        if self.args.index:
            return refresh_file_index(self.spark, self.args.downloads, self.args.index)
        return index_tree(self.spark, self.args.downloads)
