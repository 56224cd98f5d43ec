"""Replay recorded rows to a running streaming query in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from punctua.sources.storage import Location
from punctua.sources.workspace import new_scratch_path


class ReplayBatches:
    """Stages rows for replay, partitioned into one batch per ``delivery_date`` value.

    Which rows a watermark drops depends on batch boundaries, so a replay must control them to
    reproduce its effect. A batch may contain any number of files, which are read in parallel.
    """

    def __init__(self, df: DataFrame, delivery_date: Column):
        spark = df.sparkSession
        scratch_dir = Location(spark, new_scratch_path(spark, "deliveries"))
        self._waiting = scratch_dir / "waiting"
        self._delivered = scratch_dir / "delivered"
        batched_df = df.withColumn("delivery", delivery_date)
        batched_df.write.partitionBy("delivery").parquet(self._waiting.path)
        self._delivered.make_folder()
        self.stream = spark.readStream.schema(df.schema).parquet(
            (self._delivered / "*").path
        )

    def play(self, query: StreamingQuery) -> None:
        """Replay the batches, oldest first, to a query that reads ``stream``, then stop the query.

        Each batch is fully processed and the watermark updated before the next batch is released.
        """
        try:
            for name in self._waiting.names():
                if name.startswith("delivery="):
                    (self._waiting / name).move_to(
                        self._delivered / name.removeprefix("delivery=")
                    )
                    query.processAllAvailable()
        finally:
            query.stop()
