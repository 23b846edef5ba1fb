"""String helpers. "Blank" means null or empty; whitespace-only strings are not blank."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_blank(text: ColumnOrName) -> Column:
    text = as_column(text)
    return text.isNull() | (text == "")


def is_not_blank(text: ColumnOrName) -> Column:
    text = as_column(text)
    return text.isNotNull() & (text != "")


def blank_to_null(text: ColumnOrName) -> Column:
    text = as_column(text)
    return F.when(text != "", text)


def fill_blank(text: ColumnOrName, label: str = "(none)") -> Column:
    """Replace blank values with `label`."""
    return F.coalesce(blank_to_null(text), F.lit(label))


def concat_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the sorted, comma-separated labels whose condition is true, or '' if none match."""
    return F.concat_ws(
        ",", *[F.when(conditions[label], label) for label in sorted(conditions)]
    )
