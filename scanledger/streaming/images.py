"""Streaming jobs that process image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.operators.files import image_frame_count, filter_readable_images
from scanledger.operators.keyed import union_by_name
from scanledger.operators.placement import (
    build_ingest_routes,
    deduplicate_ingest_routes,
)
from scanledger.operators.records import require_keys
from scanledger.schemas import INT, LONG, STRING, TIMESTAMP, struct
from scanledger.scratch import materialize, scratch_scope
from scanledger.sources.catalog import Catalog
from scanledger.sources.listing import list_tree
from scanledger.sources.trees import copy_files, read_headers
from scanledger.streaming.job import StreamJob

STORED_IMAGES_SCHEMA = struct(
    dest=STRING,
    src=STRING,
    seriesinstanceuid=STRING,
    n_bytes=LONG,
    dest_md5=STRING,
    received_at=TIMESTAMP,
)
REJECTED_FILES_SCHEMA = struct(src=STRING, reason=STRING)
PROCESSED_FILES_SCHEMA = struct(path=STRING, length=LONG, modified_at=TIMESTAMP)
INSTANCES_SCHEMA = struct(
    seriesinstanceuid=STRING, sopinstanceuid=STRING, frames=INT, arrived_at=TIMESTAMP
)
SLICE_COUNTS_SCHEMA = struct(
    seriesinstanceuid=STRING, instances=LONG, slices=LONG, last_arrival=TIMESTAMP
)


class StoreInstancesStream(StreamJob):
    """Stores received images in the download tree. A late-arriving older image never overwrites a newer one."""

    def __init__(self, spark: SparkSession, download_root: str, folder: str):
        super().__init__(spark, folder)
        self.download_root = download_root
        self.stored = self.table("stored", STORED_IMAGES_SCHEMA, ["dest"], indexed=True)
        self.rejected = self.table("rejected", REJECTED_FILES_SCHEMA, ["src"])
        self.taken = self.table("taken_files", PROCESSED_FILES_SCHEMA, ["path"])

    def take_in(self, inbox: str) -> None:
        """Ingest the files under `inbox` that are new or modified since the last call, regardless of file name.

        Spark's file source skips hidden files, so this lists the folder and processes the files as a single batch.
        """
        with scratch_scope(self.spark):
            version = F.struct(*PROCESSED_FILES_SCHEMA.names).alias("version")
            files = (
                list_tree(self.spark, inbox)
                .filter(~F.col("is_dir"))
                .select("*", version)
            )
            unprocessed = materialize(
                files.join(self.taken.read().select(version), "version", "left_anti")
            )
            if not unprocessed.isEmpty():
                self.commit(
                    unprocessed.select(
                        "path", F.col("modified_at").alias("received_at"), "root"
                    ),
                    batch_id=0,
                )
                self.taken.amend(unprocessed.select(*PROCESSED_FILES_SCHEMA.names))

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        routes = materialize(build_ingest_routes(read_headers(batch)), self.spark)
        sort_key = F.struct("received_at", "src")
        existing = self.stored.read_like(routes).select(
            "dest", sort_key.alias("holder")
        )
        candidates = deduplicate_ingest_routes(routes).join(existing, "dest", "left")
        newer = candidates.filter(
            F.col("holder").isNull() | (sort_key > F.col("holder"))
        ).drop("holder")
        copy_results = copy_files(newer, batch, self.download_root)

        is_blocked = F.col("dest_md5").isNull()
        blocked = copy_results.filter(is_blocked).select(
            "src", F.lit("blocked_path").alias("reason")
        )
        rejected = union_by_name(
            routes.filter(F.col("reason").isNotNull()).select("src", "reason"), blocked
        )
        self.rejected.amend(
            rejected.groupBy("src").agg(F.min("reason").alias("reason"))
        )
        self.stored.amend(copy_results.filter(~is_blocked))

    def result(self) -> DataFrame:
        """Return one row per file stored in the download tree."""
        return self.stored.read()


class SliceCountStream(StreamJob):
    """Counts slices per series from a stream of file index rows. Duplicate instances are counted once."""

    def __init__(self, catalog: Catalog, folder: str):
        super().__init__(catalog.spark, folder)
        self.series = catalog.series
        self.instances = self.table(
            "instances",
            INSTANCES_SCHEMA,
            ["seriesinstanceuid", "sopinstanceuid"],
            indexed=True,
        )
        self.counts = self.table("counts", SLICE_COUNTS_SCHEMA, ["seriesinstanceuid"])

    def transform(self, source: DataFrame) -> DataFrame:
        images = require_keys(filter_readable_images(source), *self.instances.key)
        return images.groupBy(*self.instances.key).agg(
            F.max(image_frame_count()).alias("frames"),
            F.min("modified_at").alias("arrived_at"),
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        changed = self.instances.amend(batch)
        counts = (
            self.instances.read_like(changed)
            .groupBy("seriesinstanceuid")
            .agg(
                F.count("*").alias("instances"),
                F.sum("frames").alias("slices"),
                F.max("arrived_at").alias("last_arrival"),
            )
        )
        self.counts.amend(counts)

    def result(self) -> DataFrame:
        """Compare slice counts with the catalog's current expected counts.

        A series reverts to "short" if its expected count grows beyond the slices received.
        """
        expected = self.series.read().select(
            "seriesinstanceuid", F.col("numberofimages").alias("expected")
        )
        state = (
            F.when(F.col("expected").isNull(), "unknown")
            .when(F.col("slices") < F.col("expected"), "short")
            .otherwise("reached")
        )
        return (
            self.counts.read()
            .join(expected, "seriesinstanceuid", "left")
            .withColumn("state", state)
        )
