"""Upserts and updates for the catalog tables. Each returns the full updated table with a per-row change indicator."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.functions.numbers import null_to_zero
from scanledger.functions.times import timestamp_literal
from scanledger.operators.keyed import latest_per_key, skew_join, union_by_name

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

ID_BUCKETS = 4096


def upsert_patients(patients: DataFrame, batch: DataFrame, now: datetime) -> DataFrame:
    """Insert new patients and overwrite the name and sex of existing ones."""
    return upsert(patients, batch, "patient_id", now)


def upsert_studies(studies: DataFrame, batch: DataFrame, now: datetime) -> DataFrame:
    """Upsert by study UID. An existing study keeps its `studyid`, which its series reference."""
    return upsert(studies, batch, "studyinstanceuid", now, insert_only=["studyid"])


def upsert_series(
    series: DataFrame,
    batch: DataFrame,
    now: datetime,
    all_series: DataFrame | None = None,
) -> DataFrame:
    """Upsert by series UID. An existing series keeps its ID and its download and validation state.

    If `series` holds only the rows matching the batch, pass `all_series` so new IDs start above its maximum.
    """
    return upsert(
        series,
        batch.drop("series_id", "download_status", "validation"),
        "seriesinstanceuid",
        now,
        complete_new=lambda new_rows: assign_series_ids(
            series if all_series is None else all_series, new_rows
        ),
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    now: datetime,
    insert_only: Sequence[str] = (),
    complete_new: Callable[[DataFrame], DataFrame] = lambda new_rows: new_rows,
) -> DataFrame:
    """Merge the batch record with the highest `seq` per key into the target table.

    The record overwrites all shared columns, even with nulls. The result has two extra columns:
    `action` and the record's `seq`, which is null for unchanged rows.

    Updates and inserts use separate joins, since a full outer join would shuffle the whole table
    even for a small batch.
    """
    value_columns = [
        name for name in target.columns if name in batch.columns and name != key
    ]
    latest_records = latest_per_key(batch.select(key, "seq", *value_columns), [key])

    existing = _apply_updates(
        target, latest_records.drop(*insert_only), key
    ).withColumn("action", F.when(F.col("updated"), UPDATED).otherwise(KEPT))
    # Spark would push an anti join below the aggregate, and then read the batch twice instead of reusing it.
    unmatched = latest_records.join(
        target.select(key, F.lit(True).alias("_known")), key, "left"
    ).filter(F.col("_known").isNull())
    inserts = complete_new(unmatched).withColumn("action", F.lit(INSERTED))
    return stamp_audit_columns(union_by_name(existing, inserts), now).select(
        *target.columns, "action", "seq"
    )


def update_rows(
    target: DataFrame,
    updates: DataFrame,
    key: str | list[str],
    now: datetime,
    key_repeats: bool = False,
) -> DataFrame:
    """Update matching target rows with the non-key columns of `updates`, which must have one row per key.

    Matched rows get a new `date_modified` and are flagged `updated`. Unmatched updates are ignored.
    Set `key_repeats` to use a skew join if many target rows can share a key.
    """
    date_modified = F.when(F.col("updated"), timestamp_literal(now)).otherwise(
        F.col("date_modified")
    )
    return _apply_updates(target, updates, key, key_repeats).withColumn(
        "date_modified", date_modified
    )


def stamp_audit_columns(df: DataFrame, now: datetime) -> DataFrame:
    """Set audit timestamps by `action`: inserts set both dates, updates only `date_modified`."""
    action = F.col("action")
    return df.withColumns(
        {
            "date_created": F.when(
                action == INSERTED, timestamp_literal(now)
            ).otherwise(F.col("date_created")),
            "date_modified": F.when(action != KEPT, timestamp_literal(now)).otherwise(
                F.col("date_modified")
            ),
        }
    )


def assign_series_ids(series: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Assign each new series a unique surrogate key, `series_id`, above the current maximum.

    Row numbers are computed within hash buckets and interleaved across them. This avoids a global
    sort and is deterministic. Like a database sequence, it leaves gaps.
    """
    max_id = series.agg(null_to_zero(F.max("series_id"))).scalar()
    bucketed = new_rows.withColumn(
        "_bucket", F.pmod(F.xxhash64("seriesinstanceuid"), F.lit(ID_BUCKETS))
    )
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy("_bucket").orderBy("seriesinstanceuid"))
        .cast("long")
        - 1
    )
    numbered = bucketed.withColumn(
        "series_id", index_in_bucket * ID_BUCKETS + F.col("_bucket") + 1
    )
    return numbered.withColumn("series_id", max_id + F.col("series_id")).drop("_bucket")


def _apply_updates(
    target: DataFrame,
    updates: DataFrame,
    key: str | list[str],
    key_repeats: bool = False,
) -> DataFrame:
    join_keys = [key] if isinstance(key, str) else key
    value_columns = [name for name in updates.columns if name not in join_keys]
    update_structs = updates.select(*join_keys, F.struct(*value_columns).alias("_new"))
    joined = (
        skew_join(target, update_structs, join_keys)
        if key_repeats
        else target.join(update_structs, join_keys, "left")
    )
    is_matched = F.col("_new").isNotNull()
    old_values = {name: F.col(name) for name in target.columns}
    new_values = {
        name: F.when(is_matched, F.col("_new")[name]).otherwise(old_values.get(name))
        for name in value_columns
    }
    return joined.select(
        *[value.alias(name) for name, value in (old_values | new_values).items()],
        is_matched.alias("updated")
    )
