from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from squallmark.errors import InvalidRowsError, SquallmarkError
from squallmark.session import generate_scratch_name, get_shared_dir
from squallmark.sources.commits import CommitLog
from squallmark.sources.warehouse import TableSpec, Warehouse
from tests.building import june
from tests.comparing import get_physical_plan
from tests.crashing import crash_while_writing

NOTES_SPEC = TableSpec(
    name="notes",
    description="Someone's notes.",
    columns="day date, name string, note string",
    keys=("day", "name"),
    partition_by="day",
)


@pytest.fixture
def notes(spark):
    def make_notes_df(*rows):
        return spark.createDataFrame(
            [(june(day), *rest) for day, *rest in rows], NOTES_SPEC.columns
        )

    return make_notes_df


def read_notes(table):
    return sorted(row.note for row in table.read().collect())


def test_table_is_created_with_description_and_partitioning(spark, warehouse):
    table = warehouse.table(NOTES_SPEC)
    assert spark.catalog.databaseExists(warehouse.namespace)
    assert spark.catalog.getTable(table.name).description == NOTES_SPEC.description
    columns = spark.catalog.listColumns(table.name)
    assert [column.name for column in columns if column.isPartition] == ["day"]
    assert table.read().columns == ["day", "name", "note"]
    assert table.is_unwritten() and table.read().isEmpty()


def test_relative_path_resolves_against_working_directory(
    spark, notes, tmp_path, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    Warehouse(spark, "here", generate_scratch_name()).table(NOTES_SPEC).append(
        notes((1, "a", "x"))
    )
    assert (tmp_path / "here" / NOTES_SPEC.name / f"day={june(1)}").is_dir()


def test_existing_table_definition_is_preserved(spark, warehouse):
    name = warehouse.table(NOTES_SPEC).name
    warehouse.table(replace(NOTES_SPEC, description="Something else."))
    assert spark.catalog.getTable(name).description == NOTES_SPEC.description


def test_append_keeps_duplicates_and_returns_row_count(warehouse, notes):
    table = warehouse.table(NOTES_SPEC)
    assert table.append(notes((1, "a", "x"), (2, "a", "y"))) == 2
    assert table.append(notes((1, "a", "x")).select("note", "day", "name")) == 1
    assert table.append(notes()) == 0
    assert read_notes(table) == ["x", "x", "y"]


def test_date_range_read_prunes_partitions(warehouse, notes):
    table = warehouse.table(NOTES_SPEC)
    table.append(notes((1, "a", "x"), (2, "a", "y"), (3, "a", "z")))
    result_df = table.read_days(june(2), june(2))
    assert [row.note for row in result_df.collect()] == ["y"]
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.drop("note"),
        lambda df: df.withColumn("extra", F.lit(1)),
        lambda df: df.withColumn("note", F.lit(1)),
        lambda df: df.withColumn("name", F.nullif("name", F.lit("b"))),
    ],
    ids=["missing column", "extra column", "other type", "null key"],
)
def test_append_writes_nothing_on_schema_mismatch_or_null_key(warehouse, notes, spoil):
    table = warehouse.table(NOTES_SPEC)
    with pytest.raises(InvalidRowsError):
        table.append(spoil(notes((1, "a", "x"), (2, "b", "y"))))
    assert read_notes(table) == []


@pytest.mark.parametrize("partition_by", ["day", None])
def test_append_new_inserts_only_missing_keys(warehouse, notes, partition_by):
    table = warehouse.table(replace(NOTES_SPEC, partition_by=partition_by))
    assert table.append_new(notes((1, "a", "first"))) == (1, 0)
    initial_files = set(table.read().inputFiles())
    batch_df = notes((1, "a", "changed"), (1, "b", "new"), (2, "a", "newer"))
    assert table.append_new(batch_df) == (2, 1)
    assert table.append_new(batch_df) == (0, 3)
    assert read_notes(table) == ["first", "new", "newer"]
    assert initial_files < set(table.read().inputFiles())


@pytest.mark.parametrize(
    ("left_in", "offer"),
    [("_temporary/0/task_202506250000_0001_m_000000", (1, 0)), (".", (0, 1))],
    ids=["before its commit", "before telling the catalog"],
)
def test_retry_after_interrupted_write_creates_no_duplicates(
    spark, warehouse, notes, left_in, offer
):
    warehouse.table(NOTES_SPEC)
    partition_dir = Path(
        urlsplit(warehouse.folder).path, NOTES_SPEC.name, left_in, f"day={june(1)}"
    )
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"name": ["a"], "note": ["x"]}), partition_dir / "part-0.parquet"
    )

    table = Warehouse(spark, warehouse.folder, warehouse.namespace).table(NOTES_SPEC)
    assert table.append_new(notes((1, "a", "x"))) == offer
    assert read_notes(table) == ["x"]


def test_table_missing_from_catalog_recovers_existing_partitions(
    spark, warehouse, notes
):
    warehouse.table(NOTES_SPEC).append(notes((1, "a", "x")))
    reopened = Warehouse(spark, warehouse.folder, generate_scratch_name()).table(
        NOTES_SPEC
    )
    assert reopened.append_new(notes((1, "a", "x"), (2, "a", "y"))) == (1, 1)


def test_upsert_updates_deletes_and_reinserts_across_table_handles(warehouse, notes):
    warehouse.keyed_table(NOTES_SPEC).upsert(
        notes((1, "a", "old"), (1, "b", "kept"), (2, "a", "gone"))
    )
    table = warehouse.keyed_table(NOTES_SPEC)
    table.upsert(notes((1, "a", "new"), (2, "a", None)), remove_if=F.isnull("note"))
    assert read_notes(table) == ["kept", "new"]
    warehouse.keyed_table(NOTES_SPEC).upsert(notes((2, "a", "back")))
    table.upsert(notes((2, "a", "back again")))
    assert read_notes(table) == ["back again", "kept", "new"]
    assert table.revisions.read().select("revision").distinct().count() == 4


def test_reader_with_separate_catalog_sees_upserts_and_compactions(
    spark, warehouse, notes
):
    writer = warehouse.keyed_table(NOTES_SPEC)
    writer.upsert(notes((1, "a", "old")))
    reader = Warehouse(spark, warehouse.folder, generate_scratch_name()).keyed_table(
        NOTES_SPEC
    )
    assert read_notes(reader) == ["old"]
    writer.upsert(notes((1, "a", "new"), (2, "a", "added")))
    writer.upsert(notes())
    assert read_notes(reader) == ["added", "new"]
    writer.compact()
    assert read_notes(reader) == ["added", "new"]


def test_registered_keyed_table_skips_partition_recovery(
    spark, warehouse, notes, monkeypatch
):
    warehouse.keyed_table(NOTES_SPEC).upsert(notes((1, "a", "old"), (2, "a", "kept")))
    recovery_calls = []
    monkeypatch.setattr(spark.catalog, "recoverPartitions", recovery_calls.append)
    reopened = Warehouse(spark, warehouse.folder, warehouse.namespace).keyed_table(
        NOTES_SPEC
    )
    reopened.upsert(notes((1, "a", "new")))
    assert read_notes(reopened) == ["kept", "new"] and recovery_calls == []


def test_read_has_snapshot_isolation_and_shuffles_only_updated_partitions(
    warehouse, notes
):
    table = warehouse.keyed_table(NOTES_SPEC)
    table.upsert(notes((1, "a", "old"), (2, "a", "settled")))
    snapshot_df = table.read()
    table.upsert(notes((1, "a", "new")))
    assert sorted(row.note for row in snapshot_df.collect()) == ["old", "settled"]
    assert read_notes(table) == ["new", "settled"]
    assert "Exchange" not in get_physical_plan(table.read(F.col("day") == june(2)))


def test_replace_writes_only_changed_rows_within_scope(warehouse, notes):
    table = warehouse.keyed_table(NOTES_SPEC)
    table.upsert(
        notes((1, "a", "same"), (1, "b", "old"), (1, "c", "gone"), (2, "a", "outside"))
    )
    replacement_df = notes((1, "a", "same"), (1, "b", "new"), (1, "d", "added"))
    assert table.replace(replacement_df.select("day"), replacement_df) == 3
    assert table.replace(replacement_df.select("day"), replacement_df) == 0
    assert read_notes(table) == ["added", "new", "outside", "same"]


def test_old_files_can_be_deleted_after_compaction(warehouse, notes):
    table = warehouse.keyed_table(NOTES_SPEC)
    table.upsert(notes((1, "a", "old"), (1, "b", "kept"), (2, "a", "gone")))
    table.upsert(notes((1, "a", "new"), (2, "a", None)), remove_if=F.isnull("note"))
    old_files = table.revisions.read().inputFiles()
    assert table.compact() == 2
    for file in old_files:
        Path(urlsplit(file).path).unlink()
    assert read_notes(table) == ["kept", "new"] and "Exchange" not in get_physical_plan(
        table.read()
    )
    table.upsert(notes((1, "a", "newest")))
    assert read_notes(table) == ["kept", "newest"]


def test_interrupted_upsert_is_never_visible(warehouse, notes):
    table = warehouse.keyed_table(NOTES_SPEC)
    table.upsert(notes((1, "a", "old")))
    with crash_while_writing(NOTES_SPEC):
        table.upsert(notes((1, "a", "lost"), (2, "a", "lost")))
    assert read_notes(warehouse.keyed_table(NOTES_SPEC)) == ["old"]
    table.upsert(notes((3, "a", "later")))
    assert read_notes(warehouse.keyed_table(NOTES_SPEC)) == ["later", "old"]


def test_read_prunes_buckets_and_skips_pre_compaction_revisions(warehouse, notes):
    table = warehouse.keyed_table(
        replace(NOTES_SPEC, partition_by=None, bucket_by="name")
    )
    for note in ("old", "new"):
        table.upsert(notes(*[(1, name, note) for name in "abcdefgh"]))
    scope_df = notes((1, "a", None)).select("name")
    assert len(table.read_within(scope_df).inputFiles()) == 2
    table.compact()
    assert len(table.read_within(scope_df).inputFiles()) == 1
    assert read_notes(table) == ["new"] * 8


def test_commit_log_returns_latest_commit_and_rejects_concurrent_writer(
    spark, tmp_path
):
    first_writer, second_writer = (CommitLog(spark, str(tmp_path)) for _ in range(2))
    for number in range(11):
        first_writer.add({"number": number})
        assert CommitLog(spark, str(tmp_path)).newest() == {"number": number}
    with pytest.raises(SquallmarkError):
        second_writer.add({"number": -1})


def fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_shared_dir_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_shared_dir_has_no_local_fallback_on_cluster():
    with pytest.raises(SquallmarkError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session("yarn", {})[0])
