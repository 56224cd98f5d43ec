"""The serving table: a catalog table, partitioned by ``service_date``, that dashboards query."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from punctua import schemas
from punctua.dates import Day, is_in_days
from punctua.session import session_settings
from punctua.sources.storage import Location

_CREATE_TABLE_SQL = (
    "CREATE TABLE IDENTIFIER(:table) ({columns}) USING parquet "
    "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (service_date)"
)
_CLEAR_PARTITION_SQL = "INSERT OVERWRITE IDENTIFIER(:table) PARTITION (service_date = :day) TABLE {nothing}"


@dataclass(frozen=True)
class ServingTable:
    """A table in the session catalog, created on first use (at ``location``, if given)."""

    spark: SparkSession
    name: str
    location: str | None = None

    def read(self, days: Iterable[Day]) -> DataFrame:
        return self._table().filter(is_in_days("service_date", days))

    def replace(self, df: DataFrame, days: Iterable[Day]) -> None:
        """Overwrite only the partitions for ``days``, truncating any with no rows in ``df``."""
        days = set(map(str, days))
        df = df.select(*self._table().columns)
        observation = Observation()
        with session_settings(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            (
                df.filter(is_in_days("service_date", days))
                .observe(
                    observation,
                    F.collect_set("service_date").cast("array<string>").alias("days"),
                )
                .write.insertInto(self.name, overwrite=True)
            )
        empty_df = df.drop("service_date").limit(0)
        for day in days - set(observation.get["days"]):
            self.spark.sql(
                _CLEAR_PARTITION_SQL, {"table": self.name, "day": day}, nothing=empty_df
            )

    def _table(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            self._create()
        return self.spark.table(self.name)

    def _create(self) -> None:
        statement = _CREATE_TABLE_SQL.format(columns=schemas.GOLD.toDDL())
        if self.location is None:
            self.spark.sql(statement, {"table": self.name})
            return
        # Qualify the path: the catalog resolves relative paths against its warehouse directory.
        folder = Location(self.spark, self.location)
        folder.make_folder()
        sql_params = {"table": self.name, "location": folder.qualified()}
        self.spark.sql(f"{statement} LOCATION :location", sql_params)
        if folder.names():
            self.spark.catalog.recoverPartitions(self.name)


@contextmanager
def temporary_serving_table(
    spark: SparkSession, location: str
) -> Iterator[ServingTable]:
    """Yield a serving table that is dropped from the catalog on exit. Its data files are kept."""
    Location(spark, location).make_folder()
    table = ServingTable(spark, f"serving_{uuid.uuid4().hex}", location)
    try:
        yield table
    finally:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table.name})
