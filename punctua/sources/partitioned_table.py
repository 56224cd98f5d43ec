"""Partitioned Parquet tables with partition-level overwrite, merge and append.

Tasks always write to a hidden staging folder that is committed only after all tasks succeed, so
executor loss never corrupts a table and readers need no transaction log to identify valid files.
If the application crashes mid-commit, the next write recovers:

- ``replace`` still has its full source data and is simply rerun;
- ``merge`` first stages the merged rows in ``_journal``, so the commit can be replayed;
- ``append`` first stages a batch in ``_incoming``, then moves its files into place one by one.

A table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from punctua import schemas
from punctua.dates import Day, parse_day
from punctua.functions import ColumnOrName, as_column
from punctua.functions.clock import HOUR_SEC, window_floor
from punctua.session import session_settings
from punctua.sources.literals import create_literal_df
from punctua.sources.storage import Location
from punctua.sources.workspace import cached

log = logging.getLogger(__name__)

PartitionValue = Day | int | None

SLOT_SEC = HOUR_SEC

_SLOT, _DATA_FILES = "slot", "*.parquet"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_JOURNAL = "_journal"
_TARGETS = "_TARGETS"
_PUBLISHED = "_journal_published"
_INCOMING, _BATCH = "_incoming", "_BATCH"

# Creating a file has a fixed cost regardless of row count. AQE coalesces by size only, and would
# assign hundreds of small partitions to a single task while the other cores sit idle.
FULL_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"
}


class PartitionedTable:
    """A table stored as ``<root>/<field>=<value>/*.parquet``, with ``value`` computed per row.

    Rows within each file are sorted by the ``order`` columns. If ``slot`` is given, merged rows
    are written to ``slot=<value>`` subpartitions, so that a merge rewrites only the affected
    slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        field: StructField,
        value: Column,
        order: Sequence[str] = (),
        slot: Column | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.schema = schema
        self._field = field
        self._order = order
        self._levels = {field.name: value} | ({} if slot is None else {_SLOT: slot})

    def folder(self, partition: PartitionValue) -> Location:
        return self.root / self._folder_name(partition)

    def is_new(self) -> bool:
        """Return True if no partition has been written yet."""
        return not self._stored_partitions()

    def data_files(self, partition: PartitionValue) -> list[str]:
        """List a partition's Parquet file paths in name order, excluding markers and checksums."""
        folder = self.folder(partition)
        names = folder.names()
        slot_files = [
            f"{slot}/{name}"
            for slot in _filter_slot_folders(names)
            for name in (folder / slot).names()
        ]
        return [
            (folder / name).path for name in _filter_data_files([*names, *slot_files])
        ]

    def require(self, partitions: Iterable[PartitionValue]) -> list[str]:
        """Return the partitions' data files, raising ``FileNotFoundError`` if any has none."""
        files = {partition: self.data_files(partition) for partition in partitions}
        missing = [str(partition) for partition, paths in files.items() if not paths]
        if missing:
            raise FileNotFoundError(
                f"{self.root.path} has no data files for {', '.join(missing)}"
            )
        return [path for paths in files.values() for path in paths]

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read ``partitions`` (all by default) without listing files in other partitions."""
        names = self._stored_partitions()
        if partitions is not None:
            names &= {self._folder_name(partition) for partition in partitions}
        return self._scan(names)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue] | None = None,
        *,
        even: bool = False,
    ) -> list[PartitionValue]:
        """Overwrite ``partitions`` with ``df`` and return the overwritten partitions.

        Rows in other partitions are ignored, and a listed partition with no rows is truncated.
        If ``partitions`` is omitted, the partitions present in ``df`` are overwritten.

        A rebalance shuffle compacts each partition into a few files and splits large partitions
        across tasks. Set ``even`` to skip it when the data is already evenly distributed, e.g.
        after deduplication; each task then writes one file per partition.
        """
        self._finish_interrupted()
        partition_col = self._field.name
        output_df = self._labelled(df, [partition_col])
        targets = set() if partitions is None else set(partitions)
        if partitions is not None:
            output_df = output_df.filter(self._is_among(targets))
        return self._swap_in(
            output_df, [partition_col], set(map(self._folder_name, targets)), even=even
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        even: bool = False,
    ) -> list[PartitionValue]:
        """Overwrite the affected partitions or slots with ``merge_fn(existing_df, updates_df)``.

        If ``merge_fn`` reads ``updates_df`` once, it is evaluated exactly once and in full, as
        required for the output of a stateful stream. A partition written without slots is split
        into slots by the first merge that affects it. As in ``replace``, set ``even`` to write
        the result without a shuffle.
        """
        self._finish_interrupted()
        partition_cols = list(self._levels)

        def merge_with(existing_df: DataFrame) -> DataFrame:
            return self._labelled(merge_fn(existing_df, updates_df), partition_cols)

        if self.is_new():
            return self._swap_in(
                merge_with(self._scan([])), partition_cols, set(), even=even
            )
        with cached(updates_df):
            targets = self._touched_folders(updates_df)
            existing_targets = {name for name in targets if (self.root / name).exists()}
            merged_df = merge_with(self._scan(existing_targets))
            if not existing_targets:
                return (
                    self._swap_in(merged_df, partition_cols, targets, even=even)
                    if targets
                    else []
                )
            _overwrite(
                merged_df if even else merged_df.hint("rebalance", *partition_cols),
                self.root / _JOURNAL,
            )
        entry = json.dumps({"id": uuid.uuid4().hex, "folders": sorted(targets)})
        (self.root / _JOURNAL / _TARGETS).publish_text(entry)
        return self._publish_journal(entry)

    def upsert(
        self,
        updates_df: DataFrame,
        key: Sequence[str],
        delete_condition: Column | None = None,
    ) -> list[PartitionValue]:
        """Upsert ``updates_df`` by ``key``, leaving unmatched existing rows unchanged.

        Keys must be unique in ``updates_df`` and must determine the partition and slot. Keys whose
        update matches ``delete_condition`` are deleted instead. The operation is idempotent.
        """

        def apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            join_condition = [
                F.col(f"stored.{c}").eqNullSafe(F.col(f"changes.{c}")) for c in key
            ]
            unchanged_df = existing_df.alias("stored").join(
                changes_df.alias("changes"), join_condition, "left_anti"
            )
            upserts_df = (
                changes_df
                if delete_condition is None
                else changes_df.filter(~delete_condition)
            )
            return unchanged_df.unionByName(upserts_df.select(*self.schema.names))

        return self.merge(updates_df, apply_changes)

    def append(self, df: DataFrame, batch_id: str) -> bool:
        """Append ``df`` as new files, unless ``batch_id`` matches the last appended batch.

        Returns True if the batch was written. A skipped batch is never evaluated.
        """
        self._finish_interrupted()
        marker = self.root / _INCOMING / _BATCH
        partition_col = self._field.name
        is_new_batch = not marker.exists() or marker.read_text() != batch_id
        if is_new_batch:
            output_df = self._labelled(df, [partition_col]).sortWithinPartitions(
                partition_col, *self._order
            )
            _overwrite(output_df, self.root / _INCOMING, partition_col)
            marker.publish_text(batch_id)
            self._publish_incoming()
        return is_new_batch

    def _finish_interrupted(self) -> None:
        manifest = self.root / _JOURNAL / _TARGETS
        commit_marker = self.root / _PUBLISHED
        if manifest.exists():
            entry = manifest.read_text()
            if not commit_marker.exists() or commit_marker.read_text() != entry:
                self._publish_journal(entry)
        if (self.root / _INCOMING / _BATCH).exists():
            self._publish_incoming()

    def _publish_journal(self, entry: str) -> list[PartitionValue]:
        targets = set(json.loads(entry)["folders"])
        partition_cols = list(self._levels)
        journal_df = self.spark.read.schema(self.schema).parquet(
            (self.root / _JOURNAL).path
        )
        output_df = self._labelled(journal_df, partition_cols)
        targets_to_split = {
            name
            for name in targets
            if _SLOT in partition_cols and name == _top_level_folder(name)
        }
        for name in targets_to_split:
            partition_df = output_df.filter(self._is_among({self._partition(name)}))
            _overwrite(partition_df.drop(self._field.name), self.root / name, _SLOT)
        if targets - targets_to_split:
            is_written = self._is_among(
                set(map(self._partition, targets_to_split))
            ).eqNullSafe(True)
            self._swap_in(
                output_df.filter(~is_written),
                partition_cols,
                targets - targets_to_split,
                even=True,
            )
        (self.root / _PUBLISHED).write_text(entry)
        return self._partitions(targets)

    def _publish_incoming(self) -> None:
        staging_dir = self.root / _INCOMING
        for folder in filter(self._is_partition, staging_dir.names()):
            for name in _filter_data_files((staging_dir / folder).names()):
                (self.root / folder).make_folder()
                (staging_dir / folder / name).move_to(self.root / folder / name)

    def _swap_in(
        self,
        df: DataFrame,
        partition_cols: list[str],
        targets: set[str],
        *,
        even: bool = False,
    ) -> list[PartitionValue]:
        """Dynamically overwrite the partitions in ``df`` and truncate any remaining ``targets``."""
        observation = Observation()
        folders = F.transform(
            F.collect_set(F.struct(*partition_cols)),
            lambda v: _partition_path(v, partition_cols),
        )
        balanced_df = df if even else df.hint("rebalance", *partition_cols)
        with session_settings(
            balanced_df.sparkSession, {} if even else FULL_PARALLELISM_SETTINGS
        ):
            (
                balanced_df.observe(observation, folders.alias("folders"))
                .sortWithinPartitions(*partition_cols, *self._order)
                .write.partitionBy(*partition_cols)
                .option("partitionOverwriteMode", "dynamic")
                .parquet(self.root.path, mode="overwrite")
            )
        written = set(observation.get["folders"])
        for name in targets - written - set(map(_top_level_folder, written)):
            _overwrite(create_literal_df(self.spark, self.schema), self.root / name)
        log.info("replaced %d folders of %s", len(targets | written), self.root.path)
        return self._partitions(targets | written)

    def _touched_folders(self, df: DataFrame) -> set[str]:
        """Return the slots ``df`` affects, or the parent partition if it has unslotted files."""
        partition_cols = list(self._levels)
        partitions_df = (
            self._labelled(df, partition_cols).select(*partition_cols).distinct()
        )
        folders = [
            name
            for (name,) in partitions_df.select(
                _partition_path(F.struct("*"), partition_cols)
            ).collect()
        ]
        unslotted = {
            name
            for name in set(map(_top_level_folder, folders))
            if _has_data_files(self.root / name)
        }
        return unslotted | {
            name for name in folders if _top_level_folder(name) not in unslotted
        }

    def _scan(self, folders: Collection[str]) -> DataFrame:
        """Read existing partition or slot folders. Each directory depth needs a separate scan."""
        flat_paths, nested_paths = [], []
        for folder in sorted(folders):
            location = self.root / folder
            if "/" in folder:
                nested_paths.append(folder)
            elif _SLOT not in self._levels or not location.holds(f"{_SLOT}=*"):
                flat_paths.append(folder)
            elif not location.holds(_DATA_FILES):
                nested_paths.append(folder)
            else:
                flat_paths.append(f"{folder}/{_DATA_FILES}")
                nested_paths.append(f"{folder}/{_SLOT}=*")

        def read_paths(relative_paths: list[str]) -> DataFrame:
            reader = self.spark.read.schema(StructType([*self.schema, self._field]))
            paths = ((self.root / name).path for name in relative_paths)
            return self._as_read(
                reader.option("basePath", self.root.path).parquet(*paths)
            )

        dfs = [
            read_paths(relative_paths)
            for relative_paths in (flat_paths, nested_paths)
            if relative_paths
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_literal_df(self.spark, self.schema)
        )

    def _as_read(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names)

    def _labelled(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return df.select(
            *self.schema.names, *(self._levels[c].alias(c) for c in partition_cols)
        )

    def _is_among(self, partitions: set[PartitionValue]) -> Column:
        partition_col = F.col(self._field.name)
        values = sorted(map(str, partitions - {None}))
        condition = partition_col.isin(
            [F.lit(value).cast(self._field.dataType) for value in values]
        )
        return condition | partition_col.isNull() if None in partitions else condition

    def _folder_name(self, partition: PartitionValue) -> str:
        return f"{self._field.name}={_NULL_PARTITION_VALUE if partition is None else partition}"

    def _partition(self, folder_name: str) -> PartitionValue:
        raw_value = folder_name.partition("=")[2]
        if raw_value == _NULL_PARTITION_VALUE:
            return None
        return (
            parse_day(raw_value)
            if self._field.dataType == schemas.DATE
            else int(raw_value)
        )

    def _partitions(self, folders: Iterable[str]) -> list[PartitionValue]:
        return [
            self._partition(name)
            for name in sorted(set(map(_top_level_folder, folders)))
        ]

    def _is_partition(self, name: str) -> bool:
        return name.startswith(f"{self._field.name}=")

    def _stored_partitions(self) -> set[str]:
        return set(filter(self._is_partition, self.root.names()))


class DayTable(PartitionedTable):
    """A table partitioned by day into ``date=YYYY-MM-DD`` folders.

    ``day`` is the name of the date column or an expression that computes the date. A named column
    is stored in the files but read from the partition path, so filters on it prune partitions.

    If ``seconds`` (the row's time in epoch seconds) is given, merges operate on time slots of
    ``slot_sec`` seconds. The slot length must not change while any partition has slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        day: ColumnOrName = "service_date",
        order: Sequence[str] = (),
        seconds: ColumnOrName | None = None,
        slot_sec: int = SLOT_SEC,
    ):
        field = StructField("date", schemas.DATE)
        slot = None if seconds is None else window_floor(seconds, slot_sec)
        super().__init__(spark, root, schema, field, as_column(day), order, slot)
        self._day = day

    def _as_read(self, df: DataFrame) -> DataFrame:
        if isinstance(self._day, str):
            df = df.withColumn(self._day, F.col("date"))
        return super()._as_read(df)


class BucketTable(PartitionedTable):
    """A table with no natural date column, hash-partitioned on ``key`` into ``bucket=N`` folders."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: str,
        num_buckets: int,
    ):
        bucket = F.pmod(F.hash(key), num_buckets)
        super().__init__(
            spark, root, schema, StructField("bucket", schemas.INT), bucket
        )


def _overwrite(df: DataFrame, folder: Location, *partition_by: str) -> None:
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        folder.path, mode="overwrite", partitionBy=list(partition_by) or None
    )


def _partition_path(values: Column, partition_cols: Sequence[str]) -> Column:
    string_values = {
        c: F.coalesce(values[c].cast("string"), F.lit(_NULL_PARTITION_VALUE))
        for c in partition_cols
    }
    return F.concat_ws(
        "/",
        *(F.concat(F.lit(f"{name}="), value) for name, value in string_values.items()),
    )


def _top_level_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _has_data_files(folder: Location) -> bool:
    return folder.exists() and folder.holds(_DATA_FILES)


def _filter_slot_folders(names: Iterable[str]) -> list[str]:
    return [name for name in names if name.startswith(f"{_SLOT}=")]


def _filter_data_files(paths: Iterable[str]) -> list[str]:
    visible_paths = (
        path for path in paths if not path.rpartition("/")[2].startswith((".", "_"))
    )
    return [path for path in visible_paths if path.endswith(".parquet")]
