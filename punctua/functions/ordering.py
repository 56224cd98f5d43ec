"""Sort key expressions for selecting a whole row with ``min`` or ``max``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*col_names: str) -> list[Column]:
    """Return struct fields that sort by the given columns, ascending with nulls last."""
    pairs = ((F.isnull(name).alias(f"no_{name}"), F.col(name)) for name in col_names)
    return [field for pair in pairs for field in pair]
