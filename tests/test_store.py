"""Tests for atomic commits, direct Parquet reads and cleanup limited to a run's own files."""

from pathlib import Path
from unittest import mock

import pytest

from phasorlake.jobs.progress import PROGRESS, HistoryTable, IncrementalLoad
from phasorlake.jobs.upkeep import compact_small_files
from phasorlake.sources.changes import as_inserts, apply_changes, compute_changes
from phasorlake.sources.files import Folder
from phasorlake.sources.scratch import materialize, new_scratch_path, scratch_scope
from phasorlake.sources.store import Store, WritableStore, overwrite_table
from tests.support import assert_same_rows, collect_rows

LOG = HistoryTable("log", "key", "place")


def values(spark, columns, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t({columns})"
    )


def test_scratch_path_requires_shared_storage_on_cluster():
    session = mock.Mock(conf={"spark.checkpoint.dir": "hdfs://shared/work/"})
    session.sparkContext.master, session.sparkContext.getCheckpointDir.return_value = (
        "yarn",
        None,
    )
    assert new_scratch_path(session, "step").startswith(
        "hdfs://shared/work/phasorlake/step-"
    )
    session.conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "step")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        inner_df = materialize(outer_df)
    exists = [
        Path(df.inputFiles()[0].removeprefix("file:")).exists()
        for df in (outer_df, inner_df)
    ]
    assert exists == [True, False]


def test_failed_commit_rolls_back_and_overwrite_retains_old_data(spark, tmp_path):
    overwrite_table(spark.range(3), str(tmp_path), "numbers")
    files_before = set(tmp_path.rglob("*"))
    store = WritableStore(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), store.commit(load=1) as commit:
        commit.replace("numbers", spark.range(5))
        commit.meanwhile(lambda: commit.append("more", spark.range(1 // 0)))

    store = Store(spark, str(tmp_path))
    assert (store.read("numbers").count(), store.notes, "more" in store) == (
        3,
        {},
        False,
    )
    assert files_before == set(tmp_path.rglob("*"))
    overwrite_table(spark.range(7), str(tmp_path), "numbers")
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 7
    assert (
        spark.read.parquet(*map(str, tmp_path.glob("_replaced/*/numbers"))).count() == 3
    )


def test_next_writer_recovers_interrupted_commit(spark, tmp_path, monkeypatch):
    overwrite_table(spark.range(3), str(tmp_path), "numbers")
    allowed_moves = iter([Folder.move])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "move", lambda *args: next(allowed_moves, None)(*args))
        overwrite_table(spark.range(5), str(tmp_path), "numbers")
    assert Store(spark, str(tmp_path)).read("numbers").count() == 5
    assert (
        spark.read.parquet(
            WritableStore(spark, str(tmp_path)).folder("numbers")
        ).count()
        == 5
    )


def test_overwrite_rejects_unmanaged_directory(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(3), str(tmp_path), "numbers")


def test_replace_partitions_overwrites_only_written_partitions(spark, tmp_path):
    store = WritableStore(spark, str(tmp_path / "a folder"))
    for rows in ([(1, "old"), (2, "old"), (2, "older")], [(2, "new"), (3, "new")]):
        with store.commit() as commit:
            commit.replace_partitions("table", values(spark, "day, text", *rows), "day")
    assert_same_rows(store.read("table"), [(1, "old"), (2, "new"), (3, "new")])
    with pytest.raises(ValueError), store.commit() as commit:
        commit.append("table", store.read("table"))


def test_csv_round_trips_special_characters_and_nulls(spark, tmp_path):
    tokens = ["", " ", '"', "\\", ",", "\n", "\r", "\0", "#", "é", "\x85", "\xa0", "a"]
    texts = [
        None,
        "null",
        "NaN",
        *(a + b + c for a in tokens for b in tokens for c in tokens),
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, place int, last string")
    assert_same_rows(
        overwrite_table(df, str(tmp_path), "texts", file_format="csv"), rows
    )


def correct(store, changes_df):
    with store.commit() as commit:
        apply_changes(commit, LOG.name, changes_df, LOG.identity, ["key"])


def test_apply_changes_rewrites_only_partitions_with_retractions(spark, tmp_path):
    old_df = values(
        spark, "place, v, key", (2, 0, "a"), (3, 0, "a"), (4, 0, "b"), (5, 0, "c")
    )
    new_df = values(
        spark, "place, v, key", (2, 0, "a"), (3, 1, "a"), (5, 0, "c"), (6, 0, "c")
    )
    changes_df = compute_changes(old_df, new_df, LOG.identity)
    store = WritableStore(spark, str(tmp_path))
    assert_same_rows(
        changes_df,
        [(3, 0, "a", True), (3, 1, "a", False), (4, 0, "b", True), (6, 0, "c", False)],
    )
    correct(store, as_inserts(old_df))
    files_before = set(tmp_path.glob("log/*/*.parquet"))
    correct(store, changes_df)
    assert_same_rows(spark.read.parquet(store.folder(LOG.name)), new_df)
    assert [file.parent.name for file in files_before if file.exists()] == ["key=c"]
    assert store.root.names(LOG.name) == ["key=a", "key=c"] and not store.root.has(
        "_replaced"
    )


@pytest.mark.parametrize("moves_made", range(3))
def test_next_writer_recovers_interrupted_apply_changes(
    spark, tmp_path, monkeypatch, moves_made
):
    old_df = values(spark, "place, key", (1, "a"), (2, "b"))
    new_df = values(spark, "place, key", (3, "a"), (2, "b"), (4, "b"))
    correct(WritableStore(spark, str(tmp_path)), as_inserts(old_df))
    allowed_moves = iter([Folder.move] * moves_made)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "move", lambda *args: next(allowed_moves, None)(*args))
        correct(
            WritableStore(spark, str(tmp_path)),
            compute_changes(old_df, new_df, LOG.identity),
        )
    assert_same_rows(
        spark.read.parquet(WritableStore(spark, str(tmp_path)).folder(LOG.name)), new_df
    )
    assert list(tmp_path.glob("_replaced/*/log/key=a/*.parquet"))


def test_incremental_load_state_stays_bounded(spark, tmp_path):
    def make_load(commit, *rows):
        rows = values(spark, "key, place", *rows).selectExpr(
            "*", "now() AS received_at"
        )
        return IncrementalLoad(commit, rows, LOG, block_bits=3)

    store = WritableStore(spark, str(tmp_path))
    for batch_id in range(10):
        with store.commit() as commit:
            load = make_load(
                commit, ("busy", 800 + batch_id), *[("idle", 0)] * (batch_id == 2)
            )
            load.remember()
            load.append(LOG, load.rows.drop("received_at"))
    assert_same_rows(
        store.read(PROGRESS).select("key", "reach"), [("busy", 809), ("idle", 0)]
    )
    assert len(list(tmp_path.glob("_commits/0*"))) == 8

    partitions = [
        str(path.relative_to(tmp_path / "log"))
        for path in tmp_path.glob("log/*/block=*")
    ]
    compact_small_files(store, {LOG.name: partitions})
    assert len(list(tmp_path.glob("log/*/block=[01]/*.parquet"))) == len(partitions)
    assert LOG.read(store).count() == 11
    assert not [*tmp_path.glob("_staged/*"), *tmp_path.glob("_replaced/*")]

    with store.commit() as commit:
        replay_load = make_load(
            commit, ("busy", 801), ("busy", 810), ("idle", 0), ("new", 0)
        )
        assert not replay_load.is_late
        assert sorted(collect_rows(replay_load.rows.drop("received_at"))) == [
            ("busy", 810),
            ("new", 0),
        ]
        late_load = make_load(commit, ("busy", 799))
        assert late_load.is_late
        assert_same_rows(
            late_load.stored(LOG, late_load.keys, "807", "809"),
            [("busy", 807), ("busy", 808)],
        )
        assert_same_rows(late_load.nearest(LOG, late_load.keys, "low"), [("busy", 800)])
        assert_same_rows(
            late_load.nearest(LOG, late_load.keys, "9000", backwards=True),
            [("busy", 809)],
        )
        assert late_load.nearest(LOG, late_load.keys, "800", backwards=True).isEmpty()
