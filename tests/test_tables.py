from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, upper

from ledgerloom.model import LONG, TEXT, schema_of
from ledgerloom.runtime.scratch import materialize, scratch_path, scratch_scope
from ledgerloom.sources.tables import KeyedTable, Table, replace_split
from tests.builders import make_dataframe
from tests.comparison import to_tuples

SCHEMA = schema_of(id=LONG, name=TEXT)


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(spark, SCHEMA, records)


@pytest.fixture(params=[(), ("id",)], ids=["flat", "partitioned"])
def table(request, spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "table", SCHEMA, request.param)


def test_append_is_idempotent_per_load_id(table, rows):
    assert to_tuples(table.read()) == []
    table.append(rows(), "nothing")
    table.append(rows((1, "a")), "007")
    table.append(rows((1, "a")), "007")
    table.append(rows((2, "b")), 7)
    assert sorted(to_tuples(table.read())) == [(1, "a"), (2, "b")]
    assert to_tuples(table.read_load("007")) == [(1, "a")]


def test_replace_preserves_previous_versions_and_snapshot_reads(table, rows):
    table.append(rows((1, "a")), "first")
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("name", upper("name")))
    assert to_tuples(table.read()) == [(1, "A")]
    assert to_tuples(snapshot_df) == to_tuples(table.read(version=0)) == [(1, "a")]
    assert table.has_load("first")
    assert table.superseded() == [table.version_folder(0).path]


def test_uncommitted_writes_are_not_visible(table, rows):
    table.replace(rows((1, "a")))
    table.draft(rows((2, "never published")))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("name", raise_error(lit("disk full")).cast(TEXT))
        )
    assert to_tuples(table.read()) == [(1, "a")]


def test_current_version_is_readable_as_plain_parquet(spark, table, rows):
    table.append(rows((1, "a")), "first")
    table.draft(rows((2, "never published")))
    assert to_tuples(spark.read.parquet(table.version_folder().path), "id", "name") == [
        (1, "a")
    ]


def test_working_copy_does_not_modify_base_table(spark, tmp_path, rows):
    base_dir = tmp_path / "base"
    rows((1, "a")).write.parquet(str(base_dir))
    original_files = sorted(base_dir.iterdir())
    working_copy = Table(spark, tmp_path / "copy", SCHEMA, base=str(base_dir))
    working_copy.append(rows((2, "b")), "more")
    assert sorted(to_tuples(working_copy.read())) == [(1, "a"), (2, "b")]
    working_copy.replace(rows((3, "c")))
    assert to_tuples(working_copy.read()) == [(3, "c")]
    assert sorted(base_dir.iterdir()) == original_files


def test_upserts_replace_all_rows_with_matching_keys_across_compactions(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, tmp_path / "table", SCHEMA, ["id"])
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    table.upsert(rows((1, "ninth"), (None, "e")), 9)
    table.upsert(rows((1, "tenth")), 10)
    assert set(to_tuples(table.read())) == {(1, "tenth"), (2, "c"), (None, "e")}
    table.upsert(rows((3, "f")), 11, compact_after=3)
    table.upsert(rows((1, "ninth")), 9)
    assert table.version() == 2
    assert set(to_tuples(table.read())) == {
        (1, "tenth"),
        (2, "c"),
        (None, "e"),
        (3, "f"),
    }


def test_replace_split_truncates_table_with_no_incoming_rows(spark, tmp_path, rows):
    tables = {name: Table(spark, tmp_path / name, SCHEMA) for name in ("left", "right")}
    tables["right"].replace(rows((9, "old")))
    replace_split(rows((1, "a")).withColumn("side", lit("left")), "side", tables)
    assert [to_tuples(table.read()) for table in tables.values()] == [[(1, "a")], []]


def test_scratch_scope_cleans_up_only_its_own_files(spark, rows):
    outer_df = materialize(rows((1, "a")), "made-outside")
    with scratch_scope():
        assert to_tuples(materialize(outer_df, "made-inside")) == [(1, "a")]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert list(checkpoint_dir.glob("*/made-outside-*")) and not list(
        checkpoint_dir.glob("*/made-inside-*")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="test", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "anything")
