"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc` and `unix_micros` convert through the session time zone, which shifts timestamps in a
daylight saving gap. These helpers avoid that conversion, so results do not depend on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanledger.functions.text import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal with the wall-clock time of `moment`."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_micros(moment: ColumnOrName) -> Column:
    return (seconds_between(timestamp_literal(EPOCH), moment) * 1_000_000).cast("long")


def start_of_minute(moment: ColumnOrName) -> Column:
    return _truncate_to_day(moment) + F.make_dt_interval(
        F.lit(0), F.hour(moment), F.minute(moment)
    )


def start_of_hour(moment: ColumnOrName) -> Column:
    return _truncate_to_day(moment) + F.make_dt_interval(F.lit(0), F.hour(moment))


def _truncate_to_day(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date").cast("timestamp_ntz")
