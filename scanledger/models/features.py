"""Holdout split and text features shared by the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.functions.text import ColumnOrName, as_column
from scanledger.scratch import checkpoint

# Series whose id is a multiple of this value are held out of training for model evaluation.
HOLDOUT_MODULUS = 5

# Floating-point sums vary in their last digits with task order, so outputs are rounded to this precision.
DECIMAL_PLACES = 6

_ACCENTED_CHARS = "áàâãäåçéèêëíìîïñóòôõöúùûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinooooouuuuyy"


def is_held_out() -> Column:
    return F.col("series_id") % HOLDOUT_MODULUS == 0


def split_examples(examples: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split `examples` into training rows and rows to predict (held out or with a null `label_col`)."""
    examples = checkpoint(examples)
    is_training = F.col(label_col).isNotNull() & ~is_held_out()
    return examples.filter(is_training), examples.filter(~is_training)


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and strip accents, both precomposed and combining."""
    return F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}", ""),
        _ACCENTED_CHARS,
        _UNACCENTED_CHARS,
    )


def category_token(name: str, value: ColumnOrName | None = None) -> Column:
    """Build a `name=value` token for a categorical column. Null and '' map to the same token."""
    text = F.trim(as_column(name if value is None else value).cast("string"))
    return F.concat_ws("", F.lit(f"{name}="), normalize_text(text))
