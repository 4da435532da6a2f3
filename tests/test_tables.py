"""Tests for table storage, scratch workspaces and checkpoints."""

import itertools
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from marklake.operators.keyed import BatchKeys
from marklake.sources.filesystem import FileSystem
from marklake.sources.scratch import checkpoint, new_workspace_path, get_checkpoint_dir
from marklake.sources.tables import MissingTableError, Table
from tests.rows import collect_sorted


def grades(spark, *rows):
    values = ", ".join(map(repr, rows))
    return spark.sql(f"SELECT * FROM VALUES {values} AS grades(id, semester, letter)")


def test_read_raises_for_missing_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"))
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_replace_overwrites_parquet_data_and_preserves_unrelated_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.sql("SELECT 1 AS old"))
    (tmp_path / "_notes.txt").write_text("mine")
    table.replace(table.read().selectExpr("string(old + 1) AS new"))
    for df in (table.read(), spark.read.parquet(table.path)):
        assert (collect_sorted(df, "*"), df.columns) == ([("2",)], ["new"])
    assert (tmp_path / "_notes.txt").exists()


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.sql("SELECT 1 AS id, 'a' AS name"))
    table.append(spark.sql("SELECT 'b' AS name, 2 AS id"))
    for columns in (
        "'3' AS id, 'c' AS name",
        "3 AS id",
        "3 AS id, 'c' AS name, 0 AS more",
    ):
        with pytest.raises(ValueError, match="has the columns"):
            table.append(spark.sql(f"SELECT {columns}"))
    assert collect_sorted(table.read(), "*") == [(1, "a"), (2, "b")]


def test_failed_write_preserves_rows_and_does_not_commit_batch_tag(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.sql("SELECT 1L AS id"))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr("if(id = 3, raise_error('lost'), id) AS id"), "b2"
        )
    assert (
        collect_sorted(table.read(), "id")
        == collect_sorted(spark.read.parquet(table.path), "id")
        == [(1,)]
    )

    for _ in range(2):
        table.append(spark.sql("SELECT 2L AS id"), "b2")
    assert collect_sorted(table.read(), "id") == [(1,), (2,)]


@pytest.mark.parametrize("moves_before_the_crash", range(7))
def test_commit_interrupted_during_file_moves_is_rolled_forward(
    spark, tmp_path, monkeypatch, moves_before_the_crash
):
    table = Table(spark, str(tmp_path), ("semester",))
    table.replace(grades(spark, (1, "a", "F"), (2, "b", "F")))
    original_move = FileSystem.move_once
    move_counter = itertools.count()

    def move_or_crash(*args):
        if next(move_counter) == moves_before_the_crash:
            raise OSError("the cluster went away")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "move_once", move_or_crash)
        table.replace(grades(spark, (3, "a", "A"), (4, "c", "A")), "second")
    assert collect_sorted(table.read(), "id") == [(3,), (4,)] and table.has_batch(
        "second"
    )


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path / "100% [draft]"), ("semester", "letter"))
    special_chars = "a/b=[c]{d}* +%41é"
    table.replace(
        grades(
            spark,
            (1, special_chars, "F"),
            (2, special_chars, "F"),
            (3, "007", "B"),
            (4, "", "A"),
        )
    )
    unaffected_files = {path for path in table.read().inputFiles() if "=007" in path}
    updates_df = grades(spark, (1, special_chars, "C"), (4, "", "B"), (5, "007", "B"))
    table.upsert(BatchKeys(updates_df, ["id", "semester"]), updates_df)
    expected = [
        (1, special_chars, "C"),
        (2, special_chars, "F"),
        (3, "007", "B"),
        (4, "", "B"),
        (5, "007", "B"),
    ]
    assert collect_sorted(table.read(), "*") == expected
    assert unaffected_files < set(table.read().inputFiles())


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), ("semester", "letter"))
    df = grades(spark, (1, "2024-1", "A"))
    table.replace(df.limit(0))
    assert (table.read().dtypes, table.read().count()) == (df.dtypes, 0)


def test_table_path_is_not_treated_as_glob(spark, tmp_path):
    table = Table(spark, str(tmp_path / "marks [draft] {2}*"))
    table.append(spark.range(2))
    assert collect_sorted(table.read(), "id") == [(0,), (1,)]


def test_append_rejects_path_traversal_in_tag(spark, tmp_path):
    with pytest.raises(ValueError, match="a tag consists of"):
        Table(spark, str(tmp_path)).append(spark.range(1), tag="../elsewhere")


def test_workspace_paths_are_unique_and_under_checkpoint_dir(tmp_path):
    session = Mock(conf={"spark.checkpoint.dir": str(tmp_path)})
    assert Path(new_workspace_path(session)).parent == tmp_path
    assert new_workspace_path(session) != new_workspace_path(session)


def test_cluster_requires_configured_checkpoint_dir():
    session = Mock(conf={})
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_checkpoint_is_written_to_shared_checkpoint_dir(spark):
    checkpointed_df = checkpoint(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert any(checkpoint_dir.glob("rdd-*/part-*")) and checkpointed_df.count() == 3
