"""Profile string columns to show which tags the scanners populate and how."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.numbers import null_to_zero
from scanledger.functions.text import is_not_blank
from scanledger.operators.keyed import union_by_name


def profile_columns(**tables: DataFrame) -> DataFrame:
    """Compute null, empty, padded and exact distinct counts, maximum length and mode for each string column.

    Each table is scanned once to compute value frequencies, from which all metrics are derived.
    """
    value, row_count = F.col("value"), F.col("rows")
    frequencies = (
        union_by_name(
            *[_unpivot_string_columns(name, df) for name, df in tables.items()]
        )
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    count_conditions = {
        "n_null": value.isNull(),
        "n_empty": value == "",
        "n_padded": value.startswith(" ") | value.endswith(" "),
    }
    return frequencies.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("n_rows"),
        *[
            null_to_zero(F.sum(F.when(condition, row_count))).alias(name)
            for name, condition in count_conditions.items()
        ],
        F.count(value).alias("n_distinct"),
        F.max(F.length(value)).alias("max_length"),
        F.min(F.when(is_not_blank(value), F.struct(-row_count, value)))["value"].alias(
            "top_value"
        ),
        null_to_zero(F.max(F.when(is_not_blank(value), row_count))).alias("top_count"),
    )


def _unpivot_string_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per string cell, plus a zero-weight row per column so that empty tables are profiled too."""
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    zero_weight_row = df.sparkSession.range(1, numPartitions=1).toDF("rows")
    weighted = union_by_name(
        df.select(*string_columns, F.lit(1).alias("rows")), zero_weight_row
    )
    return weighted.unpivot("rows", string_columns, "column_name", "value").withColumn(
        "table_name", F.lit(table_name)
    )
