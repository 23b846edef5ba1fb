"""Streaming catalog sync driven by query responses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.text import is_not_blank
from scanledger.functions.times import timestamp_literal
from scanledger.operators import merge, records
from scanledger.operators.cohort import Cohort, filter_to_cohort
from scanledger.operators.inventory import catalog_outline
from scanledger.operators.keyed import latest_per_key, hint_shuffle_join, union_by_name
from scanledger.schemas import LONG, PATIENT, RESPONSES, SERIES, STUDY, STRING, struct
from scanledger.scratch import materialize
from scanledger.sources.catalog import Catalog
from scanledger.sources.tables import Table, empty_dataframe
from scanledger.streaming.job import Clock, StreamJob

RECORD_KEY_COLUMNS = ["level", "record_key"]

_RECORD_AND_PARENT_KEY_COLUMNS = [*RECORD_KEY_COLUMNS, "query_key"]
_SERIES_KEYS = {"record_key": "seriesinstanceuid", "query_key": "studyinstanceuid"}


class CatalogSyncStream(StreamJob):
    """Upserts responses into the catalog, matching a single batch sync regardless of arrival order.

    A study or series whose parent is not in the catalog yet is buffered and retried in every micro-batch.
    The last applied `seq` is tracked per record, so stale responses that arrive late are ignored.
    Studies that predate the stream keep their `studyid`; all others use the one from their latest response.

    Each micro-batch merges only the catalog rows it references and skips levels with no responses.
    Series responses dominate the data volume, so they are parsed early and only orphans keep their raw tags.
    """

    def __init__(
        self, catalog: Catalog, cohort: Cohort, folder: str, clock: Clock = datetime.now
    ):
        super().__init__(catalog.spark, folder)
        self.catalog = catalog
        self.cohort = cohort
        self.clock = clock
        applied_schema = struct(level=STRING, record_key=STRING, last_seq=LONG)
        earlier_studies_schema = struct(studyinstanceuid=STRING, earlier_id=STRING)
        self.applied = self.table(
            "applied", applied_schema, ["record_key", "level"], indexed=True
        )
        self.held = self.table("held", struct(RESPONSES, record_key=STRING))
        self.earlier_studies = self.table(
            "earlier_studies",
            earlier_studies_schema,
            ["studyinstanceuid"],
            indexed=True,
        )

    def prepare(self) -> None:
        if not self.earlier_studies.is_written():
            studies = self.catalog.studies.read()
            self.earlier_studies.replace(
                studies.select("studyinstanceuid", F.col("studyid").alias("earlier_id"))
            )

    def transform(self, source: DataFrame) -> DataFrame:
        """Keep match responses that have all required fields. The parent record need not exist yet."""
        level = F.col("level")
        is_valid = (
            F.when(
                level == STUDY,
                is_not_blank("query_key") & is_not_blank(records.tag("StudyID")),
            )
            .when(level == SERIES, F.col("query_key").isNotNull())
            .otherwise(True)
        )
        matches = records.filter_match_responses(source).withColumn(
            "record_key", records.record_key()
        )
        return records.require_keys(matches, "record_key").filter(is_valid)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        responses = union_by_name(self.held.read(), batch)
        now = self.clock()
        latest = materialize(
            latest_per_key(
                _filter_levels(responses, PATIENT, STUDY),
                _RECORD_AND_PARENT_KEY_COLUMNS,
            )
        )
        parents = materialize(
            _filter_newer_responses(latest, self._applied_to(latest, PATIENT, STUDY))
        )
        batch_levels = parents.agg(F.collect_set("level")).first()[0]
        upsert_by_level = {PATIENT: self._amend_patients, STUDY: self._amend_studies}
        applied_seqs = [
            _get_applied_seqs(level, upsert(parents, now))
            for level, upsert in upsert_by_level.items()
            if level in batch_levels
        ]

        series, orphans = self._read_series(_filter_levels(responses, SERIES))
        changed_uids = self._changed_series(series)
        if not changed_uids.isEmpty():
            applied_seqs.append(
                _get_applied_seqs(SERIES, self._amend_series(series, changed_uids, now))
            )
        if applied_seqs:
            self.applied.amend(union_by_name(*applied_seqs))
        children = union_by_name(_filter_levels(parents, STUDY), orphans)
        pending = _filter_newer_responses(
            latest_per_key(children, _RECORD_AND_PARENT_KEY_COLUMNS),
            self._applied_to(children, STUDY, SERIES),
        )
        self.held.replace(pending)

    def result(self) -> DataFrame:
        """Return every catalog record with its last applied `seq`."""
        return catalog_outline(*self.catalog.read(), "numberofimages").join(
            self.applied.read(), RECORD_KEY_COLUMNS, "left"
        )

    def _applied_to(self, responses: DataFrame, *levels: str) -> DataFrame:
        return _filter_levels(
            self.applied.read_like(responses, as_lookup=True), *levels
        )

    def _amend_patients(self, responses: DataFrame, now: datetime) -> DataFrame:
        updates = filter_to_cohort(records.patient_records(responses), self.cohort)
        patients = self.catalog.patients
        return _write_changed_rows(
            patients, merge.upsert_patients(patients.read_like(updates), updates, now)
        )

    def _amend_studies(self, responses: DataFrame, now: datetime) -> DataFrame:
        incoming = records.study_records(responses)
        existing = materialize(self.catalog.studies.read_like(incoming))
        updates = (
            records.filter_studies_of_known_patients(
                incoming, self.catalog.patients.read_like(incoming, as_lookup=True)
            )
            .join(
                self.earlier_studies.read_like(incoming, as_lookup=True),
                "studyinstanceuid",
                "left",
            )
            .withColumn("studyid", F.coalesce("earlier_id", "studyid"))
        )
        merged = materialize(merge.upsert(existing, updates, "studyinstanceuid", now))
        updated = merged.filter(F.col("action") == merge.UPDATED)
        # Update the series first: once the study is written, a retried batch could not detect that its id changed.
        self._pass_on_study_ids(
            updated.join(existing, ["studyinstanceuid", "studyid"], "left_anti"), now
        )
        return _write_changed_rows(self.catalog.studies, merged)

    def _pass_on_study_ids(self, changed_studies: DataFrame, now: datetime) -> None:
        """Propagate changed study ids to the series that this stream wrote with the previous id."""
        if changed_studies.isEmpty():
            return
        series = self.catalog.series
        mismatched_series = materialize(
            series.read()
            .join(
                changed_studies.select(
                    "studyinstanceuid", F.col("studyid").alias("new_id")
                ),
                "studyinstanceuid",
            )
            .filter(F.col("studyid") != F.col("new_id"))
            .select(
                F.lit(SERIES).alias("level"),
                F.col("seriesinstanceuid").alias("record_key"),
                "new_id",
            )
        )
        streamed_series = mismatched_series.join(
            self.applied.read_like(mismatched_series), RECORD_KEY_COLUMNS, "left_semi"
        )
        new_ids = materialize(
            streamed_series.select(
                F.col("record_key").alias("seriesinstanceuid"), "new_id"
            ).distinct()
        )
        if not new_ids.isEmpty():
            stale = (
                series.read_like(new_ids)
                .join(new_ids, series.key)
                .select(*series.schema.names, "new_id")
            )
            series.amend(
                stale.withColumns(
                    {
                        "studyid": F.col("new_id"),
                        "date_modified": timestamp_literal(now),
                    }
                )
            )

    def _read_series(self, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split responses into parsed series records whose study is in the catalog and raw orphan responses."""
        renamed = responses.withColumnsRenamed(_SERIES_KEYS)
        studies = self.catalog.studies.read_like(renamed, as_lookup=True)
        with_study_id = (
            records.attach_study_id(renamed, studies, keep_orphans=True)
            .withColumnsRenamed({new: old for old, new in _SERIES_KEYS.items()})
            .withColumn(
                "response", F.when(F.col("is_orphan"), F.struct(*responses.columns))
            )
        )
        parsed = records.series_records(
            with_study_id, keep=["studyid", "is_orphan", "response"]
        )
        incoming = materialize(parsed.drop("bad_columns"))
        return incoming.filter("NOT is_orphan").drop(
            "is_orphan", "response"
        ), incoming.filter("is_orphan").select("response.*")

    def _changed_series(self, incoming: DataFrame) -> DataFrame:
        """Return the series UIDs with an incoming record newer than the last applied one."""
        keys = incoming.select(
            F.lit(SERIES).alias("level"),
            F.col("seriesinstanceuid").alias("record_key"),
            "seq",
        )
        newer = _filter_newer_responses(
            keys.groupBy(*RECORD_KEY_COLUMNS).agg(F.max("seq").alias("seq")),
            self._applied_to(keys, SERIES),
        )
        return materialize(newer.select(F.col("record_key").alias("seriesinstanceuid")))

    def _amend_series(
        self, incoming: DataFrame, changed_uids: DataFrame, now: datetime
    ) -> DataFrame:
        """Upsert the changed series without reading the columns that the incoming records overwrite."""
        series = self.catalog.series
        updates = latest_per_key(incoming, series.key).join(
            hint_shuffle_join(changed_uids), series.key
        )
        pruned = materialize(
            series.read_like(changed_uids).drop(*incoming.drop(*series.key).columns)
        )
        existing = union_by_name(empty_dataframe(self.spark, series.schema), pruned)
        return _write_changed_rows(
            series,
            merge.upsert_series(existing, updates, now, all_series=series.read()),
        )


def _filter_levels(df: DataFrame, *levels: str) -> DataFrame:
    return df.filter(F.col("level").isin(*levels))


def _write_changed_rows(table: Table, merged: DataFrame) -> DataFrame:
    return table.amend(merged.filter(F.col("action") != merge.KEPT))


def _get_applied_seqs(level: str, written: DataFrame) -> DataFrame:
    key = F.col(records.KEY_COLUMNS[level])
    return written.select(
        F.lit(level).alias("level"),
        key.alias("record_key"),
        F.col("seq").alias("last_seq"),
    )


def _filter_newer_responses(responses: DataFrame, applied_seqs: DataFrame) -> DataFrame:
    joined = responses.join(applied_seqs, RECORD_KEY_COLUMNS, "left")
    return joined.filter(
        F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
    ).drop("last_seq")
