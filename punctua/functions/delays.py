"""Column expressions for predicted delay, lateness and aggregate delay metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctua.defaults import LATE_THRESHOLD_SEC
from punctua.functions import ColumnOrName, as_column


def predicted_delay() -> Column:
    """Return the arrival delay (including 0), falling back to the departure delay if it is null."""
    return F.coalesce("arrival_delay", "departure_delay")


def is_late(
    delay: ColumnOrName = "delay_sec", threshold_sec: int = LATE_THRESHOLD_SEC
) -> Column:
    """Check whether ``delay`` is strictly above the threshold."""
    return as_column(delay) > threshold_sec


def delay_measures(*names: str) -> list[Column]:
    """Return the named aggregates of ``delay_sec``. ``pct_late`` is a fraction from 0 to 1."""
    measures = {
        "avg_delay_sec": F.avg("delay_sec"),
        "max_delay_sec": F.max("delay_sec"),
        "total_delay_sec": F.sum("delay_sec"),
        "pct_late": F.avg(is_late().cast("double")),
        "n_late": F.count_if(is_late()),
        "n_predictions": F.count("*"),
    }
    return [measures[name].alias(name) for name in names]
