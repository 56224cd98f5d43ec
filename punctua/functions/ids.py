"""Helpers for id columns. The feeds encode a missing id as an empty string rather than null."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctua.functions import ColumnOrName, as_column


def has_non_empty_ids(*id_cols: ColumnOrName) -> Column:
    """Return a filter for rows where none of ``id_cols`` is null or empty."""
    return reduce(and_, (as_column(col) != "" for col in id_cols))


def empty_to_null(col: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.when(has_non_empty_ids(col), as_column(col))
