"""Helpers that avoid re-evaluating expensive projections."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns through a generator so that it is evaluated only once.

    The optimizer would otherwise inline an expensive expression into every filter that uses one of its fields.
    """
    return F.inline(F.array(struct_col))
