"""Lookup tables for computing patient progress from a small batch of series without a full catalog scan."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scanledger.operators.keyed import hint_shuffle_join
from scanledger.operators.progress import compute_download_progress
from scanledger.operators.status import overlay_statuses
from scanledger.schemas import STRING, struct
from scanledger.scratch import materialize
from scanledger.sources.catalog import Catalog
from scanledger.sources.locations import Location
from scanledger.sources.tables import Table

_SERIES_INDEX_SCHEMA = struct(
    seriesinstanceuid=STRING, studyid=STRING, download_status=STRING
)
_STUDIES_INDEX_SCHEMA = struct(studyid=STRING, patient_id=STRING)


class CatalogLinkIndex:
    """Narrow projections of the catalog's join keys, stored under `folder` and each sorted by its lookup key."""

    def __init__(self, catalog: Catalog, folder: str):
        def make_index_table(name: str, schema: StructType, key_column: str) -> Table:
            return Table(
                catalog.spark, f"{folder}/{name}", schema, [key_column], indexed=True
            )

        self.catalog, self.folder = catalog, folder
        self.series_by_uid = make_index_table(
            "series_by_uid", _SERIES_INDEX_SCHEMA, "seriesinstanceuid"
        )
        self.series_by_study = make_index_table(
            "series_by_study", _SERIES_INDEX_SCHEMA, "studyid"
        )
        self.studies_by_id = make_index_table(
            "studies_by_id", _STUDIES_INDEX_SCHEMA, "studyid"
        )
        self.studies_by_patient = make_index_table(
            "studies_by_patient", _STUDIES_INDEX_SCHEMA, "patient_id"
        )

    def follow_catalog(
        self, on_refresh: Callable[[DataFrame, DataFrame, DataFrame], None]
    ) -> None:
        """If the catalog was written since the last call, rebuild the index and pass the catalog to `on_refresh`."""
        tables = self.catalog.patients, self.catalog.studies, self.catalog.series
        version = hashlib.sha256(
            repr([table.current_folders() for table in tables]).encode()
        ).hexdigest()
        marker = Location(self.catalog.spark, f"{self.folder}/followed/{version}")
        if marker.exists():
            return
        patients, studies, series = self.catalog.read()
        study_keys = studies.join(
            hint_shuffle_join(patients), "patient_id", "left_semi"
        ).select(*_STUDIES_INDEX_SCHEMA.names)
        self.studies_by_patient.replace(self.studies_by_id.replace(study_keys))
        self.series_by_study.replace(
            self.series_by_uid.replace(series.select(*_SERIES_INDEX_SCHEMA.names))
        )
        on_refresh(patients, studies, series)
        marker.touch()

    def progress_of_owners(
        self, changed_series: DataFrame, statuses: Table
    ) -> DataFrame:
        """Compute progress for the patients affected by `changed_series`, with `statuses` overriding the catalog's."""
        study_ids = materialize(
            self.series_by_uid.read_like(changed_series).select("studyid")
        )
        patient_ids = materialize(
            self.studies_by_id.read_like(study_ids).select("patient_id")
        )
        studies = materialize(self.studies_by_patient.read_like(patient_ids))
        series = materialize(self.series_by_study.read_like(studies))
        current_series = overlay_statuses(
            series, statuses.read_like(series, as_lookup=True)
        )
        return compute_progress_without_broadcast(
            patient_ids.distinct(), studies, current_series
        )


def compute_progress_without_broadcast(
    patients: DataFrame, studies: DataFrame, series: DataFrame
) -> DataFrame:
    """Run `compute_download_progress` with shuffle joins to avoid rebroadcasting in every micro-batch."""
    return compute_download_progress(
        hint_shuffle_join(patients), studies, hint_shuffle_join(series)
    )
