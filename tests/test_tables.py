from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from docktide.session import get_shared_dir
from docktide.sources.table import Table, TableSpec
from tests.builders import make_df, values
from tests.faults import crash_inside_write

NOTES = TableSpec(
    "notes",
    {"id": "string", "day": "date", "text": "string"},
    ("month",),
    "day",
    key=("id",),
)
MAY, JUNE = date(2024, 5, 31), date(2024, 6, 1)


@pytest.fixture
def notes(spark):
    def make_notes_df(*rows):
        records = [dict(zip(NOTES.schema, row, strict=True)) for row in rows]
        return make_df(spark, NOTES.schema, records)

    return make_notes_df


def list_data_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


def test_new_table_is_empty_with_declared_schema(warehouse):
    warehouse.create_tables()
    for table in warehouse.layers:
        assert table.read().dtypes == list(table.spec.schema.items())
        assert table.read().isEmpty()


def test_read_raises_on_missing_table_or_schema_mismatch(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table(NOTES).read()
    warehouse.table(NOTES).create()
    with pytest.raises(ValueError, match="other columns"):
        warehouse.table(replace(NOTES, schema=NOTES.schema | {"text": "int"})).read()


def test_replace_does_not_overwrite_non_table_directory(spark, tmp_path, notes):
    unrelated_file = tmp_path / "notes" / "theirs.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), NOTES).replace(notes())
    assert unrelated_file.read_text() == "keep me"


def test_upsert_rewrites_only_affected_partitions(warehouse, notes):
    table = warehouse.table(NOTES)
    table.upsert(notes(("a", MAY, "old"), ("b", JUNE, "old"), ("c", JUNE, "old")))
    may_files = list_data_files(table.folder_of({"month": 202405}))
    for updates_df in (notes(("b", JUNE, "new"), ("d", JUNE, "new")),) * 2 + (notes(),):
        table.upsert(updates_df)
    assert dict(values(table.read(), "id", "text")) == dict(
        a="old", b="new", c="old", d="new"
    )
    assert list_data_files(table.folder_of({"month": 202405})) == may_files


def test_upsert_loses_no_data_on_crash_during_partition_swap(spark, warehouse, notes):
    table = warehouse.table(NOTES)
    table.upsert(notes(("a", MAY, "old"), ("b", JUNE, "old"), ("c", JUNE, "old")))
    with crash_inside_write("notes"):
        table.upsert(notes(("d", JUNE, "new")))
    expected = dict(a="old", b="old", c="old", d="new")
    assert dict(values(table.read(), "id", "text")) == expected
    table.upsert(notes(("d", JUNE, "new")))
    assert values(spark.read.parquet(table.path), "id", "text") == list(
        expected.items()
    )


def test_append_is_idempotent_per_load_id_and_empty_load_writes_no_files(
    warehouse, notes
):
    table = warehouse.table(replace(NOTES, partitions=("month", "load_id")))
    table.append(notes(), "empty")
    assert list_data_files(table.path) == []
    for load_id in ("first", "second", "first"):
        table.append(notes(("a", MAY, load_id), ("a", JUNE, load_id)), load_id)
    assert table.read().count() == 4


def test_read_since_date_prunes_earlier_partitions(warehouse, notes):
    table = warehouse.table(NOTES)
    table.replace(notes(("a", MAY, ""), ("b", JUNE, ""), ("c", date(2024, 6, 2), "")))
    for path in list_data_files(table.folder_of({"month": 202405})):
        path.write_text("corrupted on purpose for this test")
    assert values(table.read(since=date(2024, 6, 2)), "id") == [("c",)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
