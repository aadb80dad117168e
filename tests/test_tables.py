"""Tests for Parquet tables, the event table, JDBC storage and the CSV export."""

from datetime import date
from pathlib import Path

import pytest

from cartlight import workspace
from cartlight.sources import jdbc, tables
from cartlight.sources.commits import CommitLog
from cartlight.sources.exports import read_ranking_csv, write_ranking_csv
from cartlight.sources.schemas import EVENT_COLUMNS, EVENTS, FEED, SchemaMismatch
from cartlight.sources.tables import Table, publish, read_table
from cartlight.workspace import create_small_df
from tests.compare import rows
from tests.shops import (
    parse_utc,
    generate_edge_case_tables,
    make_event,
    make_df,
    make_sample_events,
)
from tests.stops import stopped_before_commit

OLD = parse_utc("2019-09-01")
NEW = parse_utc("2019-12-01")


@pytest.fixture
def stored(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/with space/t", keys=["id"])
    data = [
        (1, [("a", 1)], "x", "keep", OLD),
        (2, [("a", 1), ("b", 2)], "y", "mine", OLD),
    ]
    schema = "id int, m map<string, int>, v string, note string, last_updated timestamp"
    table.replace(create_small_df(spark, data, schema))
    return table


@pytest.fixture
def updates(spark):
    data = [(2, [("c", 3)], None), (3, None, "z")]
    return create_small_df(spark, data, "id int, m map<string, int>, v string")


@pytest.mark.parametrize("write", [Table.upsert, Table.patch])
def test_updates_overwrite_supplied_columns_and_preserve_others(
    spark, stored, updates, write
):
    write(stored, updates, now=NEW)
    assert rows(read_table(spark, stored.path)) == [
        (1, [("a", 1)], "x", "keep", OLD),
        (2, [("c", 3)], None, "mine", NEW),
        (3, None, "z", None, NEW),
    ]


def test_last_upsert_reports_changes_after_later_patches(stored, updates):
    stored.upsert(updates)
    stored.patch(updates.withColumn("id", updates.id + 10))
    changes = rows(stored.last_upsert().select("id", "change"))
    assert changes == [(1, "kept"), (2, "replaced"), (3, "inserted")]


@pytest.mark.parametrize("write", [Table.upsert, Table.patch])
def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, stored, updates, write
):
    original_rows = rows(stored.read())
    with stopped_before_commit("/t"):
        write(stored, updates, {"done": True})
    reopened = Table(spark, stored.path, keys=["id"])
    assert rows(reopened.read()) == original_rows and "done" not in reopened.marks()

    write(reopened, updates, {"done": True})
    assert reopened.read().count() == 3 and reopened.marks()["done"]


@pytest.mark.parametrize(("tolerated_share", "keeps_base"), [(0.2, False), (10, True)])
def test_patches_are_compacted_when_limit_is_exceeded(
    spark, stored, monkeypatch, tolerated_share, keeps_base
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 2)
    monkeypatch.setattr(tables, "MAX_PATCHED_SHARE", tolerated_share)
    for value in "abcde":
        stored.patch(create_small_df(spark, [(2, value)], "id int, v string"))
        assert len(stored.log.latest().writes) <= 3
        assert rows(stored.read()["id", "v", "note"]) == [
            (1, "x", "keep"),
            (2, value, "mine"),
        ]
    assert (stored.log.latest().writes[0] == 1) == keeps_base


def test_table_cannot_be_created_over_plain_parquet(spark, updates, tmp_path):
    updates.write.parquet(f"{tmp_path}/plain")
    with pytest.raises(FileExistsError):
        Table(spark, f"{tmp_path}/plain", keys=["id"]).upsert(updates.limit(1))
    assert read_table(spark, f"{tmp_path}/plain").count() == 2


def test_patch_can_add_new_column(spark, stored):
    stored.patch(create_small_df(spark, [(1, 0.5)], "id int, extra double"))
    assert rows(stored.read().select("id", "extra")) == [(1, 0.5), (2, None)]


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = CommitLog(spark, str(tmp_path))
    second_writer = CommitLog(spark, str(tmp_path))
    stale_commit = second_writer.latest()
    first_writer.publish(first_writer.latest(), marks={"by": "one"})
    with pytest.raises(FileExistsError):
        second_writer.publish(stale_commit, marks={"by": "other"})
    assert second_writer.latest().marks == {"by": "one"}


def test_commit_log_finds_latest_of_many_commits(spark, tmp_path):
    writer = CommitLog(spark, str(tmp_path))
    for commit_number in range(1, 20):
        writer.publish(writer.latest())
        assert CommitLog(spark, str(tmp_path)).latest().number == commit_number


def test_republishing_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    first_df = publish(spark.range(1), str(tmp_path))
    second_df = publish(spark.range(2), str(tmp_path))
    assert (first_df.count(), second_df.count(), (tmp_path / "notes.txt").exists()) == (
        1,
        2,
        True,
    )


def test_uncommitted_first_write_is_not_read_as_plain_parquet(spark, tmp_path):
    with stopped_before_commit("/t"):
        publish(spark.range(1), f"{tmp_path}/t")
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/t")


def test_opening_table_with_different_keys_fails(spark, stored):
    with pytest.raises(SchemaMismatch):
        Table(spark, stored.path, keys=["v"])


def test_small_appends_are_compacted_without_rewriting_base_data(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(100_000))
    for batch_id in range(40):
        table.append(spark.range(-batch_id - 1, -batch_id, 1, 1), {"batch": batch_id})
        table.fold_appends()
        assert len(table.log.latest().writes) <= tables.MAX_APPENDS
    assert table.log.latest().writes[0] == 1 and table.marks()["batch"] == 39
    assert table.read().count() == table.read().distinct().count() == 100_040


def test_scratch_tables_are_removed_after_use(spark):
    with workspace.Scratch() as scratch:
        (file_uri,) = scratch.table(spark.range(0, 5, 1, 1)).inputFiles()
        assert Path(file_uri.removeprefix("file://")).exists()
    assert not Path(file_uri.removeprefix("file://")).parent.exists()


def test_jdbc_round_trip_preserves_events(spark, tmp_path):
    events = make_df(spark, generate_edge_case_tables()["shop_events"])
    database = jdbc.Database.embedded(spark, f"{tmp_path}/db")
    jdbc.append_events_jdbc(events, database, "events")
    jdbc.append_events_jdbc(events, database, "events")
    assert rows(jdbc.scan_events_jdbc(spark, database, "events")) == rows(
        events.union(events)
    )


@pytest.fixture
def machine_far_from_utc(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/St_Johns"))
    yield
    timezone_cls.setDefault(original_timezone)


def test_jdbc_scan_deduplicates_rows_from_retried_tasks(spark, tmp_path):
    events = make_df(spark, make_sample_events())
    database = jdbc.Database.embedded(spark, f"{tmp_path}/db")
    jdbc.append_events_jdbc(events, database, "events")
    jdbc_options = database.connection("events")
    written_df = workspace.materialize(spark.read.load(format="jdbc", **jdbc_options))
    written_df.write.save(format="jdbc", mode="append", **jdbc_options)
    assert rows(jdbc.scan_events_jdbc(spark, database, "events")) == rows(events)


def test_database_loads_session_config_and_omits_password_from_repr(spark):
    session = spark.newSession()
    assert jdbc.Database.from_settings(session) is None
    # The URL and password are dummy test values.
    settings = {"url": "jdbc:x://db.invalid", "password": "made-up", "connections": "3"}
    for key, value in settings.items():
        session.conf.set(jdbc.SETTINGS_PREFIX + key, value)
    database = jdbc.Database.from_settings(session)
    assert database == jdbc.Database("jdbc:x://db.invalid", {"password": "made-up"}, 3)
    assert "made-up" not in repr(database)


def test_cluster_does_not_fall_back_to_local_storage(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    with pytest.raises(RuntimeError):
        workspace.new_work_folder(spark, "anything")
    with pytest.raises(RuntimeError):
        jdbc.Database.embedded(spark, "anywhere")


def test_ranking_csv_is_single_file_sorted_by_score_at_full_precision(spark, tmp_path):
    scores = [(5, 1 / 3), (2**53 + 1, 0.9), (4, 1 / 3)]
    ranking_df = create_small_df(
        spark, scores, "user_id long, purchase_probability double"
    )
    write_ranking_csv(ranking_df.limit(1), f"{tmp_path}/best")
    lines = (
        Path(write_ranking_csv(ranking_df, f"{tmp_path}/best")).read_text().splitlines()
    )
    assert lines == [
        "user_id,purchase_probability",
        f"{2**53 + 1},0.9",
        f"4,{1 / 3}",
        f"5,{1 / 3}",
    ]
    assert rows(read_ranking_csv(spark, f"{tmp_path}/best")) == rows(ranking_df)
