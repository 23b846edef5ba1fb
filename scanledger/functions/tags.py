"""Parse string tags from responses and image headers into typed values. Malformed input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanledger.functions.numbers import finite_or_null
from scanledger.functions.text import ColumnOrName, as_column, blank_to_null

# Spark's casts accept values that the DICOM value representations IS, DS, DA and TM do not allow
# ("NaN", "1d", tabs, a seconds value of 60), so strings are validated by regex before casting.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DOUBLE_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
_HEX_PATTERN = r"\A[0-9A-Fa-f]+\z"
_DATE_PATTERN = r"(?!0000)[0-9]{8}"
_TIME_PATTERN = r"([01][0-9]|2[0-3])([0-5][0-9]([0-5][0-9](\.[0-9]{1,6})?)?)?"
_PADDED_DATETIME_PATTERN = r"(....)(..)(..)T(..)(..)(..)(\.[0-9]{6})?.*"


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer from ASCII digits, allowing a sign and surrounding spaces."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite double, using the integer syntax plus an optional fraction and exponent."""
    text = as_column(text)
    return F.when(text.rlike(_DOUBLE_PATTERN), finite_or_null(text.try_cast("double")))


def parse_hex(text: ColumnOrName) -> Column:
    """Decode an even-length hex string to bytes."""
    text = as_column(text)
    return F.when(
        text.rlike(_HEX_PATTERN) & (F.octet_length(text) % 2 == 0), F.unhex(text)
    )


_PARSERS = {
    "string": as_column,
    "int": parse_integer,
    "double": parse_double,
    "binary": parse_hex,
}


def get_tag_value(tags: ColumnOrName, key: str, dtype: str = "string") -> Column:
    """Look up `key` in a tag map and parse it as `dtype`. A missing tag is null; an empty string tag stays ''."""
    if dtype not in _PARSERS:
        raise ValueError(
            f"tag {key}: type {dtype!r} is not one of {', '.join(_PARSERS)}"
        )
    return _PARSERS[dtype](as_column(tags)[key])


def combine_date_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Parse a `yyyyMMdd` date and an `HH[mm[ss[.ffffff]]]` time into a timestamp.

    A blank time defaults to midnight. Return null if the date is missing or either part is malformed or out of range.
    """
    text = F.concat(date, F.lit("T"), F.coalesce(time, F.lit("")))
    iso = F.regexp_replace(
        F.concat(text, F.lit("000000")), _PADDED_DATETIME_PATTERN, "$1-$2-$3 $4:$5:$6$7"
    )
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T({_TIME_PATTERN})?\z"),
        iso.try_cast("timestamp_ntz"),
    )


def concat_date_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Join the raw date and time with a space, skipping blank values. Return null if both are blank."""
    return blank_to_null(F.concat_ws(" ", blank_to_null(date), blank_to_null(time)))
