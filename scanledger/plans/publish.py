"""Jobs that publish the catalog for downstream consumers."""

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanledger.functions.names import SNAPSHOT_PREFIX, snapshot_name
from scanledger.functions.times import timestamp_literal
from scanledger.operators.inventory import SPREADSHEET_ROWS, cap_inventory, inventory
from scanledger.operators.progress import STUDY_KEY
from scanledger.sources.catalog import TABLE_NAMES, Catalog
from scanledger.sources.csv_files import CsvReport, csv_writer, read_csv
from scanledger.sources.locations import Location

_SNAPSHOT_NAME_PATTERN = re.compile(
    SNAPSHOT_PREFIX + r"_\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d\.csv"
)


def publish_inventory(
    catalog: Catalog,
    folder: str,
    now: datetime,
    rows_per_file: int = SPREADSHEET_ROWS,
    study_key: str = STUDY_KEY,
) -> DataFrame:
    """Write the full inventory as a snapshot named after `now`, then read it back and return it.

    A snapshot is a folder of CSV files that each fit into a spreadsheet. It is published atomically
    and is not rewritten for the same `now`. Nothing is written for an empty catalog.
    """
    patients, studies, series = catalog.read()
    inventory_df = inventory(patients, studies, series, study_key)
    name_row = patients.select(snapshot_name(timestamp_literal(now))).first()
    if name_row is None:
        return inventory_df
    snapshot = Location(catalog.spark, folder) / name_row[0]
    if not snapshot.exists():
        snapshot.publish(
            csv_writer(inventory_df).option("maxRecordsPerFile", rows_per_file)
        )
    return read_csv(catalog.spark, snapshot.path, inventory_df.schema)


def list_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """List the completed snapshots in a folder, oldest first. A retention policy may expire all but the last."""
    location = Location(spark, folder)
    return [
        (location / name).path
        for name in location.names(f"{SNAPSHOT_PREFIX}_*")
        if _SNAPSHOT_NAME_PATTERN.fullmatch(name)
    ]


def write_spreadsheet(
    catalog: Catalog,
    path: str,
    limit: int = SPREADSHEET_ROWS,
    study_key: str = STUDY_KEY,
) -> DataFrame:
    """Write the first `limit` inventory rows, in order, as a single CSV file, then read it back and return it."""
    inventory_df = cap_inventory(*catalog.read(), limit, study_key)
    return CsvReport(catalog.spark, path).replace(
        inventory_df.repartition(1).sortWithinPartitions("position").drop("position")
    )


def export_catalog(catalog: Catalog, folder: str) -> None:
    """Write the three tables as plain `<folder>/<name>.parquet`, for queries, for other tools or as seed data."""
    for name, df in zip(TABLE_NAMES, catalog.read()):
        Location(catalog.spark, f"{folder}/{name}.parquet").publish(
            df.write.format("parquet")
        )
