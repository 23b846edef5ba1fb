"""Helpers for relative, '/'-separated paths and the three image folder layouts."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanledger.functions.text import ColumnOrName, as_column

IMAGE_SUFFIX = ".dcm"
MAX_NAME_BYTES = 255

# Fixed parts of folder names. Existing directory trees depend on them.
UNKNOWN_SERIES = "Unknown_Series"
UNKNOWN_PATIENT = "Unknown"
NO_DESCRIPTION = "No Description"
UID_SEPARATOR = "___"


def path_basename(path: ColumnOrName) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def folder_of(path: ColumnOrName) -> Column:
    """Return the parent folder, or '' for a top-level path."""
    length = F.octet_length(path) - F.octet_length(path_basename(path)) - 1
    return F.substring(as_column(path).cast("binary"), 1, length).cast("string")


def path_depth(folder: ColumnOrName) -> Column:
    """Return the number of path segments, or 0 for the root ''."""
    return F.when(as_column(folder) == "", 0).otherwise(F.size(F.split(folder, "/")))


def with_ancestors(folder: ColumnOrName) -> Column:
    """Return an array of the folder's ancestors, starting at the root '', followed by the folder itself."""
    segments = F.split(folder, "/")
    return F.transform(
        F.sequence(F.lit(0), path_depth(folder)),
        lambda depth: F.array_join(F.slice(segments, 1, depth), "/"),
    )


def has_suffix(
    path: ColumnOrName, suffix: str = IMAGE_SUFFIX, ignore_case: bool = False
) -> Column:
    exact_match = as_column(path).endswith(suffix)
    return (
        exact_match
        | F.right(path, F.lit(len(suffix))).rlike("(?i)" + re.escape(suffix))
        if ignore_case
        else exact_match
    )


def is_plain_path(path: ColumnOrName) -> Column:
    """Check whether a path is safe to create under a root folder.

    No segment may be empty, '.' or '..', exceed `MAX_NAME_BYTES`, or contain NUL.
    """
    path = as_column(path)
    wrapped = F.concat(F.lit("/"), path, F.lit("/"))
    has_unsafe_segment = (
        wrapped.contains("//") | wrapped.contains("/./") | wrapped.contains("/../")
    )
    one_character_per_byte = F.decode(path.cast("binary"), "ISO-8859-1")
    has_long_segment = one_character_per_byte.rlike(
        rf"(\A|/)[^/]{{{MAX_NAME_BYTES + 1}}}"
    )
    is_too_long = (F.octet_length(path) > MAX_NAME_BYTES) & has_long_segment
    return ~(has_unsafe_segment | path.contains("\0") | is_too_long)


def download_folder(patient: ColumnOrName, description: ColumnOrName) -> Column:
    """Build `patient/description`. Return just `patient` if the description is empty, or null if it is null."""
    patient = as_column(patient)
    description = as_column(description)
    return F.when(description == "", patient).otherwise(
        _join_path(patient, description)
    )


def ingest_folder(patient: ColumnOrName, description: ColumnOrName) -> Column:
    """Build an image's download folder, falling back to `UNKNOWN_SERIES` for a null description."""
    return download_folder(patient, F.coalesce(description, F.lit(UNKNOWN_SERIES)))


def ingest_path(
    patient: ColumnOrName, description: ColumnOrName, instance_uid: ColumnOrName
) -> Column:
    """Build a received image's path in the download tree: `patient/description/<instance UID>.dcm`."""
    return _join_path(
        ingest_folder(patient, description), F.concat(instance_uid, F.lit(IMAGE_SUFFIX))
    )


def layout_folder_tail(
    patient: ColumnOrName, description: ColumnOrName, uid: ColumnOrName
) -> Column:
    """Build `patient/<description>___<last two components of the series UID>`."""
    return _build_series_folder(patient, description, F.substring_index(uid, ".", -2))


def layout_folder_strip(
    patient: ColumnOrName, description: ColumnOrName, uid: ColumnOrName
) -> Column:
    """Build `patient/<description>___<series UID without its first six components>`.

    A UID with two to six components yields an empty suffix; a UID without a dot is used unchanged.
    """
    uid = as_column(uid)
    uid_suffix = F.coalesce(F.get(F.split(uid, r"\.", 7), 6), F.lit(""))
    return _build_series_folder(
        patient, description, F.when(uid.contains("."), uid_suffix).otherwise(uid)
    )


def layout_path_tail(
    patient: ColumnOrName,
    description: ColumnOrName,
    uid: ColumnOrName,
    name: ColumnOrName,
) -> Column:
    """Build a file's path under its `layout_folder_tail` folder."""
    return _join_path(layout_folder_tail(patient, description, uid), name)


def layout_path_strip(
    patient: ColumnOrName,
    description: ColumnOrName,
    uid: ColumnOrName,
    name: ColumnOrName,
) -> Column:
    """Build a file's path under its `layout_folder_strip` folder."""
    return _join_path(layout_folder_strip(patient, description, uid), name)


def _build_series_folder(
    patient: ColumnOrName, description: ColumnOrName, uid_suffix: Column
) -> Column:
    normalized_description = F.replace(description, F.lit(" "), F.lit("_"))
    return _join_path(
        patient, F.concat(normalized_description, F.lit(UID_SEPARATOR), uid_suffix)
    )


def _join_path(folder: ColumnOrName, name: ColumnOrName) -> Column:
    return F.concat(folder, F.lit("/"), name)
