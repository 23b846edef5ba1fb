"""File names of patient archives and inventory snapshots."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanledger.functions.text import ColumnOrName, as_column, blank_to_null

# Fixed parts of the published file names. Downstream consumers of archives and snapshots depend on them.
DELIMITER = "__seriesCount"
ARCHIVE_SUFFIX = ".zip"
SNAPSHOT_PREFIX = "dicom_inventory"


def archive_name(
    patient: ColumnOrName, total_series: ColumnOrName, delimiter: str = DELIMITER
) -> Column:
    """Build `<patient><delimiter><series count>.zip`. Adding a series changes the archive name."""
    return F.concat(
        patient,
        F.lit(delimiter),
        as_column(total_series).cast("string"),
        F.lit(ARCHIVE_SUFFIX),
    )


def archive_source_dir(name: ColumnOrName, delimiter: str = DELIMITER) -> Column:
    """Extract the source patient folder from an archive name: the text before the first delimiter."""
    return F.substring_index(name, delimiter, 1)


def archive_series_count(name: ColumnOrName, delimiter: str = DELIMITER) -> Column:
    """Extract the series count, or return null if the name does not match the `archive_name` format."""
    delimiter_pos = F.instr(name, delimiter)
    suffix = F.substr(name, delimiter_pos + len(delimiter))
    digits = F.regexp_extract(suffix, r"\A([0-9]{1,9})\.zip\z", 1)
    return F.when(delimiter_pos > 1, blank_to_null(digits).cast("int"))


def snapshot_name(moment: ColumnOrName, prefix: str = SNAPSHOT_PREFIX) -> Column:
    """Build `<prefix>_<date>_<time>.csv`. The time uses dashes because Hadoop paths cannot contain colons."""
    fields = [
        extract(moment)
        for extract in (F.year, F.month, F.day, F.hour, F.minute, F.second)
    ]
    name = F.format_string(
        "%s_%04d-%02d-%02d_%02d-%02d-%02d.csv", F.lit(prefix), *fields
    )
    return F.when(as_column(moment).isNotNull(), name)
