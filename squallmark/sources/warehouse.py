"""Parquet tables in a catalog namespace.

All writes are append-only: no job overwrites or deletes a file, so an interrupted job loses no data
and is safe to rerun. Commit records track which files supersede older ones. Each table assumes a
single writer at a time.
"""

import logging
import os.path
import re
import secrets
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squallmark.errors import InvalidRowsError
from squallmark.operators.joins import BROADCAST_NUMBERS, large
from squallmark.operators.pruning import collect_distinct_values, matching
from squallmark.operators.versions import get_earliest_per_key, get_latest_per_key
from squallmark.session import materialize, generate_scratch_name, get_shared_dir
from squallmark.sources.commits import CommitLog

log = logging.getLogger(__name__)

BUCKETS = 16

_REVISION_COLUMN = "revision"
_LEAD = "_lead"
_NOT_NULL_ERROR = "null in the required column"
_CODEC = "zstd"
_MIN_ROWS_PER_TASK = 25_000
_MOST_TASK_ROWS = 1_000_000

# A row-wise transform that adds derived columns. Must not modify key, required or partition columns.
Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout. Key and ``required`` columns are non-nullable.

    A keyed table with no natural partition column can set ``bucket_by`` to one of its keys.
    """

    name: str
    description: str
    columns: str
    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    subpartition_by: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        """The partition columns in directory order, outermost first."""
        return [name for name in (self.partition_by, self.subpartition_by) if name]


class WriteResult(NamedTuple):
    """The number of rows appended and skipped when writing a batch."""

    appended: int
    skipped: int


class AppendTable:
    """An append-only table. Created if missing; an existing definition is left unchanged."""

    def __init__(self, warehouse: "Warehouse", spec: TableSpec) -> None:
        self.spark = warehouse.spark
        self.spec = spec
        self.name = f"{warehouse.namespace}.{spec.name}"
        self.columns = StructType.fromDDL(spec.columns).fieldNames()
        self.folder = f"{warehouse.folder}/{spec.name}"
        self._moves = CommitLog(self.spark, f"{self.folder}/_moves")
        self._open()

    def read(self) -> DataFrame:
        """Refresh the table and return all rows, with columns in their declared order."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*self.columns)

    def read_days(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read an inclusive range of date partitions, pruning the rest before file listing."""
        return self.read().filter(
            F.col(self.spec.partition_by).between(start_date, end_date)
        )

    def read_partitions(self, values: Sequence[object]) -> DataFrame:
        """Read the given partitions, pruning the rest before file listing."""
        return self.read().filter(F.col(self.spec.partition_by).isin(list(values)))

    def is_unwritten(self) -> bool:
        """Return True if nothing has been appended yet. Reads metadata only."""
        if self.spec.partition_columns:
            return self._sql("SHOW PARTITIONS IDENTIFIER(:table)").first() is None
        return not self.read().inputFiles()

    def discover_partition(self, column: str, value: int) -> None:
        """Recover partitions from storage if the given partition is missing from the catalog."""
        show_sql = f"SHOW PARTITIONS IDENTIFIER(:table) PARTITION ({column} = {value})"
        if self._sql(show_sql).first() is None:
            self.spark.catalog.recoverPartitions(self.name)

    def append(
        self, rows: DataFrame, *, distinct: bool = False, derive: Transform = _identity
    ) -> int:
        """Append ``rows``, deduplicating if ``distinct`` is set, and return the number written.

        ``derive`` is applied after the shuffle, so the columns it adds are not shuffled.

        Raises ``InvalidRowsError`` and writes nothing if the schema does not match the table's
        or a required column contains a null.
        """
        table_dtypes = dict(self.spark.table(self.name).dtypes)
        if mismatches := sorted(set(derive(rows).dtypes) ^ set(table_dtypes.items())):
            raise InvalidRowsError(
                f"The load and the table {self.name} differ in {mismatches}."
            )
        observation = Observation()
        repartition = self._dealt_without_copies if distinct else self._dealt
        output_df = self._in_file_order(
            derive(repartition(self._refusing_nulls(rows))), observation
        )
        try:
            self._insert(output_df.select(*table_dtypes))
        except PySparkException as error:
            if violation := re.search(rf"{_NOT_NULL_ERROR} \w+", str(error)):
                raise InvalidRowsError(
                    f"The load for {self.name} has a {violation[0]}."
                ) from error
            raise
        row_count = observation.get["rows"]
        log.info("Appended %d rows to %s", row_count, self.name)
        return row_count

    def append_new(
        self,
        rows: DataFrame,
        keys: Sequence[str] | None = None,
        *,
        distinct: bool = False,
        derive: Transform = _identity,
    ) -> WriteResult:
        """Append only rows whose key is not in the table yet, so that retries are idempotent.

        Expects one row per key. With ``distinct``, exact duplicates are dropped first and excluded
        from the counts. See also ``append``.
        """
        if self.is_unwritten():
            return WriteResult(self.append(rows, distinct=distinct, derive=derive), 0)
        rows = materialize(derive(rows.distinct() if distinct else rows))
        row_count, existing_df = self._partitions_of(rows)
        appended = self.append(
            _exclude_existing_keys(existing_df, rows, keys or self.spec.keys, row_count)
        )
        log.info(
            "Skipped %d rows that %s already holds", row_count - appended, self.name
        )
        return WriteResult(appended, row_count - appended)

    def not_stored(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose ``keys`` are not in the table yet."""
        row_count, existing_df = self._partitions_of(rows)
        return _exclude_existing_keys(existing_df, rows, keys, row_count)

    def rewrite_partitions(
        self,
        values: Sequence[date | int],
        build_partition: Callable[[date | int], DataFrame],
    ) -> None:
        """Overwrite each given partition with ``build_partition(value)`` in a single commit.

        Rows are written to new directories, then the catalog's partition locations are updated.
        The old directories are left intact and can be expired. Each partition is written by its
        own concurrent Spark job, which avoids shuffling or sorting by the partition column.
        """
        target_dir = f"/_rewritten/{generate_scratch_name()}"
        partition_col = self.spec.partition_by
        locations = {
            str(value): f"{target_dir}/{partition_col}={value}" for value in values
        }

        def write_partition(value: date | int) -> None:
            folder = self.folder + locations[str(value)]
            build_partition(value).drop(partition_col).write.parquet(
                folder, compression=_CODEC
            )

        inherit_properties = inheritable_thread_target(self.spark)
        pool = ThreadPoolExecutor(self.spark.sparkContext.defaultParallelism)
        try:
            for future in [
                pool.submit(inherit_properties(write_partition), value)
                for value in values
            ]:
                future.result()
        finally:
            pool.shutdown(cancel_futures=True)
        self._moves.add(self._moves.newest() | locations)
        self._point_to(locations)

    def _point_to(self, locations: Mapping[str, str]) -> None:
        for value, folder in locations.items():
            alter_sql = "ALTER TABLE IDENTIFIER(:table)"
            partition = self._partition_clause(value)
            self._sql(
                f"{alter_sql} {partition} SET LOCATION :folder",
                folder=self.folder + folder,
            )

    def _partition_clause(self, value: str) -> str:
        return f"PARTITION ({self.spec.partition_by} = '{value}')"

    def _partitions_of(self, rows: DataFrame) -> tuple[int, DataFrame]:
        """Return the batch's row count and the existing rows in the partitions it affects."""
        if not self.spec.partition_by:
            return rows.count(), self.read()
        partition_counts = dict(rows.groupBy(self.spec.partition_by).count().collect())
        return sum(partition_counts.values()), self.read_partitions(
            list(partition_counts)
        )

    def _refusing_nulls(self, rows: DataFrame) -> DataFrame:
        """Add not-null checks ahead of the shuffle, so they fail before any file is written."""
        return rows.withColumns(
            {
                name: F.coalesce(name, F.raise_error(f"{_NOT_NULL_ERROR} {name}"))
                for name in (*self.spec.keys, *self.spec.required)
            }
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Rebalance small and skewed partitions to produce evenly sized output files."""
        return rows.hint("rebalance", *self.spec.partition_columns)

    def _dealt_without_copies(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows in file order and deduplicate them with a single shuffle.

        Duplicates land in the same partition. Partitions are sized by row count, because
        compressed size is a poor estimate of the memory a sort needs.
        """
        spec, row_count = self.spec, rows.count()
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
        )
        num_partitions = max(parallelism, row_count // _MOST_TASK_ROWS + 1)
        sort_cols = list(
            dict.fromkeys([*spec.partition_columns, *spec.sort_by, *spec.keys])
        )
        all_cols = list(dict.fromkeys([*sort_cols, *rows.columns]))
        return get_earliest_per_key(
            rows.repartitionByRange(num_partitions, *sort_cols), all_cols, sort_cols[:1]
        )

    def _in_file_order(self, rows: DataFrame, observation: Observation) -> DataFrame:
        """Count and sort rows after the shuffle, where task retries are not double-counted."""
        partition_cols = self.spec.partition_columns
        rows = rows.observe(observation, F.count("*").alias("rows"))
        if self.spec.sort_by:
            return rows.sortWithinPartitions(*partition_cols, *self.spec.sort_by)
        return rows

    def _insert(self, rows: DataFrame) -> None:
        """Insert rows using a staging directory unique to this write.

        With the default directory, leftover task output from a killed job would be committed too.
        """
        staging_option = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
        )
        options = f"{staging_option}, 'compression' = '{_CODEC}'"
        insert_sql = (
            f"INSERT INTO IDENTIFIER(:table) WITH ({options}) SELECT * FROM {{rows}}"
        )
        rows.sparkSession.sql(insert_sql, args={"table": self.name}, rows=rows)

    def _open(self) -> None:
        try:
            self._create()
        except PySparkException as error:
            if error.getCondition() == "LOCATION_ALREADY_EXISTS":
                # Without a metastore, table definitions do not persist across sessions.
                self._create("LOCATION :folder", folder=self.folder)
            elif error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
            elif self.spec.subpartition_by == _REVISION_COLUMN:
                # Keyed tables use their commit log to detect partitions missing from the catalog.
                return
            # A job may also have failed after writing files but before updating the catalog.
            if any(
                column.isPartition
                for column in self.spark.catalog.listColumns(self.name)
            ):
                self.spark.catalog.recoverPartitions(self.name)
            if locations := self._moves.newest():
                partitions = " ".join(map(self._partition_clause, locations))
                self._sql(
                    f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS {partitions}"
                )
                self._point_to(locations)

    def _create(self, location_clause: str = "", **params: str) -> None:
        spec = self.spec
        partition_cols = ", ".join(self.spec.partition_columns)
        partition_clause = (
            f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
        )
        create_sql = f"""
            CREATE TABLE IDENTIFIER(:table) ({spec.columns})
            USING parquet {partition_clause} COMMENT :description {location_clause}"""
        self._sql(create_sql, description=spec.description, **params)

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, args={"table": self.name, **params})


def _exclude_existing_keys(
    existing_df: DataFrame, rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Return the rows whose keys are not in ``existing_df``. ``row_count`` is the size of ``rows``.

    A batch has little overlap with existing data on its leading key, usually the run ID. Only rows
    with overlapping values are shuffled and anti-joined, unless the batch has too many distinct
    values to broadcast.
    """
    leading_key_hash = F.xxhash64(F.col(keys[0]).cast("string"))
    hash_matches = leading_key_hash == F.col(_LEAD)
    batch_hashes = rows.select(leading_key_hash.alias(_LEAD)).distinct()
    if row_count > BROADCAST_NUMBERS and batch_hashes.count() > BROADCAST_NUMBERS:
        return _anti_join(existing_df, rows, keys)
    candidates_df = existing_df.join(
        F.broadcast(batch_hashes), hash_matches, "left_semi"
    )
    shared_hashes = F.broadcast(
        candidates_df.select(leading_key_hash.alias(_LEAD)).distinct()
    )
    unmatched_df = _anti_join(
        candidates_df, rows.join(shared_hashes, hash_matches, "left_semi"), keys
    )
    return unmatched_df.unionByName(rows.join(shared_hashes, hash_matches, "left_anti"))


def _anti_join(
    existing_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Existing keys can have any number of duplicates, so deduplicate them before the shuffle.
    return rows.join(
        large(existing_df.select(*keys).distinct()), list(keys), "left_anti"
    )


@dataclass(frozen=True)
class _Commit:
    """A keyed table's commit state: its live revisions and the partitions with one or several."""

    first: int = 1
    last: int = 0
    reserved: int = 0
    abandoned: Sequence[int] = ()
    written: Sequence[str] = ()
    revised: Sequence[str] = ()

    def after(self, partitions: set[str]) -> "_Commit":
        """Return the state after writing the reserved revision to ``partitions``."""
        return replace(
            self,
            last=self.reserved,
            abandoned=[
                *self.abandoned,
                *range(max(self.last + 1, self.first), self.reserved),
            ],
            written=sorted(partitions.union(self.written)),
            revised=sorted(partitions.intersection(self.written).union(self.revised)),
        )


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Parquet files are immutable, so each upsert appends its rows under the next revision number
    and readers select the latest revision per key. An upsert therefore reads no existing data and
    writes only the changed rows, regardless of table size. Upserts are atomic: they become visible
    only once their commit record is written. The partition column must be one of the keys.
    """

    def __init__(self, warehouse: "Warehouse", spec: TableSpec) -> None:
        self.spec = spec
        self.columns = StructType.fromDDL(spec.columns).fieldNames()
        columns = f"{spec.columns}, is_removed boolean, revision bigint"
        storage_spec = replace(spec, columns=columns, subpartition_by=_REVISION_COLUMN)
        if spec.bucket_by:
            storage_spec = replace(
                storage_spec, columns=f"{columns}, bucket int", partition_by="bucket"
            )
        self.revisions = warehouse.table(storage_spec)
        self._commits = CommitLog(warehouse.spark, f"{self.revisions.folder}/_commits")
        self._in_catalog = 0
        partition_col = storage_spec.partition_by
        self._partition = (
            F.col(partition_col).cast("string") if partition_col else F.lit("")
        )

    def revision(self) -> int:
        """Return the last committed revision number, or 0 if there is none. Reads metadata only."""
        return self._state().last

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a ``where`` predicate on key columns.

        Revisions older than the last compaction are pruned. Only partitions with multiple live
        revisions need a shuffle to select the latest row per key.
        """
        state, revision = self._state(), F.col("revision")
        is_live = revision.between(state.first, state.last) & ~revision.isin(
            *state.abandoned
        )
        current_df = self.revisions.read().filter(
            is_live if where is None else is_live & where
        )
        if state.revised:
            is_revised = self._partition.isin(*state.revised)
            # A key has at most one row per revision, so a map-side sort would save little.
            versions_df = current_df.filter(is_revised).repartition(*self.spec.keys)
            latest_df = get_latest_per_key(versions_df, self.spec.keys, ["revision"])
            current_df = latest_df.unionByName(current_df.filter(~is_revised))
        return current_df.filter(~F.col("is_removed")).select(*self.columns)

    def read_within(self, scope_df: DataFrame) -> DataFrame:
        """Return current rows matching ``scope_df``, which holds distinct full or partial keys."""
        partition_col = self.spec.partition_by
        partition_filter = None
        if partition_col in scope_df.columns:
            partition_filter = F.col(partition_col).isin(
                collect_distinct_values(scope_df, partition_col)
            )
        elif self.spec.bucket_by in scope_df.columns:
            partition_filter = F.col("bucket").isin(
                collect_distinct_values(scope_df, self._bucket())
            )
        if scope_df.columns == [partition_col]:
            return self.read(partition_filter)
        return matching(self.read(partition_filter), scope_df, scope_df.columns)

    def upsert(self, rows: DataFrame, remove_if: Column | None = None) -> int:
        """Upsert ``rows`` (one per key), treating rows that match ``remove_if`` as deletes."""
        is_removed = F.lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        return self._commit(self._reserve(), rows.withColumn("is_removed", is_removed))

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` (one per key). Earlier files are no longer read."""
        revision = self._reserve().reserved
        empty_state = _Commit(first=revision, reserved=revision)
        return self._commit(empty_state, rows.withColumn("is_removed", F.lit(False)))

    def replace(self, scope_df: DataFrame, rows: DataFrame) -> int:
        """Replace all rows matching ``scope_df`` (see ``read_within``) with ``rows``.

        Only the differences are written; unchanged rows are skipped.
        """
        if not self.revision():
            return self.upsert(rows)
        keys = list(self.spec.keys)
        values = F.struct(*[name for name in self.columns if name not in keys])
        old_df = self.read_within(scope_df).select(*keys, values.alias("old"))
        new_df = rows.select(*keys, values.alias("new"))
        changed_df = old_df.join(new_df, keys, "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        return self.upsert(
            changed_df.select("*", "new.*"), remove_if=F.col("new").isNull()
        )

    def compact(self) -> int:
        """Rewrite current rows as one revision to speed up reads. Older files can then expire."""
        return self.overwrite(self.read())

    def _state(self) -> _Commit:
        """Load the latest commit and sync the catalog, as the writer may have used another one."""
        state = _Commit(**self._commits.newest())
        if state.last != self._in_catalog:
            self.revisions.discover_partition(_REVISION_COLUMN, state.last)
            self._in_catalog = state.last
        return state

    def _reserve(self) -> _Commit:
        """Reserve a new revision number, so that files left by a failed upsert are never read."""
        state = self._state()
        state = replace(state, reserved=state.reserved + 1)
        self._commits.add(asdict(state))
        return state

    def _commit(self, state: _Commit, rows: DataFrame) -> int:
        rows = rows.withColumn("revision", F.lit(state.reserved).cast("bigint"))
        if self.spec.bucket_by:
            rows = rows.withColumn("bucket", self._bucket())
        observation = Observation()
        rows = rows.observe(
            observation, F.collect_set(self._partition).alias("partitions")
        )
        row_count = self.revisions.append(rows.select(*self.revisions.columns))
        self._commits.add(
            asdict(state.after(set(observation.get["partitions"] if row_count else ())))
        )
        self._in_catalog = state.reserved
        return row_count

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.spec.bucket_by), F.lit(BUCKETS)).cast("int")


class Warehouse:
    """A catalog namespace, created if missing, with its tables stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, namespace: str) -> None:
        self.spark = spark
        # The catalog would resolve a relative path against its default warehouse directory.
        self.folder = (
            folder.rstrip("/") if urlsplit(folder).scheme else os.path.abspath(folder)
        )
        self.namespace = namespace
        self._opened: dict[TableSpec, AppendTable] = {}
        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :folder",
            args={"namespace": namespace, "folder": self.folder},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse in the cluster's shared directory."""
        name = generate_scratch_name()
        return cls(spark, f"{get_shared_dir(spark)}/{name}", name)

    def table(self, spec: TableSpec) -> AppendTable:
        """Open an append-only table."""
        if spec not in self._opened:
            self._opened[spec] = AppendTable(self, spec)
        return self._opened[spec]

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        """Open a table with one current row per key."""
        return KeyedTable(self, spec)

    def stream_checkpoint(self, table_name: str) -> str:
        """Return the checkpoint location for the stream that writes to ``table_name``."""
        return f"{self.folder}/_checkpoints/{table_name}"
