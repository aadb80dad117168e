"""End-to-end CLI tests, from CSV ingestion to streaming scores."""

import pytest

from cartlight.cli import COMMANDS, EXIT_INCOMPLETE, main
from cartlight.features.store import SCHEMAS
from cartlight.sources.commits import CommitLog
from cartlight.sources.dataset import table_path
from cartlight.sources.tables import read_table
from tests.compare import rows
from tests.shops import generate_edge_case_tables, write_csv

FOREST_ARGS = "--trees 3 --max-depth 2"


def run(command: str) -> int:
    return main(command.split())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Run the end-to-end command and return its output directory."""
    folder = tmp_path_factory.mktemp("cli")
    csv_path = write_csv(folder / "log.csv", generate_edge_case_tables()["shop_events"])
    assert run(f"run {csv_path} --output {folder} {FOREST_ARGS}") == 0
    return folder


def test_batch_commands_run_in_sequence(spark, folder, tmp_path, capsys):
    events, store, model = (
        f"--{name} {tmp_path}/{name}" for name in ("events", "store", "model")
    )
    assert (
        run(f"ingest {folder}/log.csv {folder}/absent.csv --output {tmp_path}")
        == EXIT_INCOMPLETE
    )
    assert "missing" in capsys.readouterr().out
    for command in (
        f"explore {events}",
        f"features {events} {store} --cutoff 2019-11-01 --reference-date 2019-12-31",
        f"predict {events} {store} {FOREST_ARGS}",
        f"train {events} {model} --as-of 2019-11-16T00:00+01:00 {FOREST_ARGS}",
        f"score {store} {model}",
        f"rank-products {events} {FOREST_ARGS}",
    ):
        assert run(f"{command} --output {tmp_path}/out") == 0
    assert (
        read_table(spark, f"{tmp_path}/out/scores").agg({"recency": "min"}).first()[0]
        >= 29
    )
    assert run(f"segment-history {events} --table {tmp_path}/history") == 0


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-distinct", "events"),
        ("stream-volume", "hourly_volume"),
        ("stream-trending", "trending_products"),
        ("stream-carts", "cart_outcomes"),
        ("stream-segments", "user_segments"),
        ("stream-revenue --store {shop}/store", "segment_revenue"),
        ("stream-interactions --store {own}", "interaction_features"),
        (
            "stream-scores --events {shop}/events --model {shop}/model --until 2019-12-08",
            "purchase_scores",
        ),
    ],
)
def test_streaming_commands_populate_output_table(
    spark, folder, awkward_shop, tmp_path, command, table
):
    inbox = table_path(awkward_shop, "event_feed")
    command = command.format(shop=folder, own=tmp_path)
    assert run(f"{command} --inbox {inbox} --output {tmp_path}") == 0
    assert not read_table(spark, f"{tmp_path}/{table}").isEmpty()


def test_feature_import_requires_empty_store(spark, awkward_shop, tmp_path):
    source_path = table_path(awkward_shop, "stored_product_features")
    command = f"import product_features --table {source_path} --store {tmp_path}"
    assert run(command) == 0
    assert read_table(spark, f"{tmp_path}/product_features").count() == 4
    with pytest.raises(FileExistsError):
        run(command)


def test_failed_analysis_is_reported_and_retried_on_restart(
    spark, folder, tmp_path, capsys
):
    command = (
        f"run {folder}/log.csv {folder}/absent.csv --output {tmp_path} {FOREST_ARGS}"
    )
    blocking_file = tmp_path / "exploration" / "top_brands"
    blocking_file.parent.mkdir()
    blocking_file.write_text("a file where the result's folder should be")
    assert run(command) == EXIT_INCOMPLETE
    stdout = capsys.readouterr().out
    assert "Left out absent.csv: missing" in stdout and "Left out top_brands" in stdout

    blocking_file.unlink()
    assert (
        run(command) == EXIT_INCOMPLETE and "top_brands" not in capsys.readouterr().out
    )
    for table in ("exploration/top_brands", "model", "ranking/scores"):
        assert CommitLog(spark, f"{tmp_path}/{table}").latest().number == 1


def test_feature_store_export_import_round_trip(spark, folder, tmp_path):
    assert (
        run(f"export-documents --store {folder}/store --documents {tmp_path}/json") == 0
    )
    assert (
        run(f"import-documents --documents {tmp_path}/json --store {tmp_path}/store")
        == 0
    )
    for name in SCHEMAS:
        before, after = (
            read_table(spark, f"{root}/store/{name}") for root in (folder, tmp_path)
        )
        assert rows(after.select(before.columns)) == rows(before)


def test_compact_and_show_table(folder, capsys):
    table_arg = f"--table {folder}/exploration/purchase_funnel"
    assert run(f"compact {table_arg}") == run(f"show {table_arg}") == 0
    assert "Purchase" in capsys.readouterr().out


@pytest.mark.parametrize("name", COMMANDS)
def test_command_help_lists_all_arguments(name, capsys):
    with pytest.raises(SystemExit):
        run(f"{name} --help")
    _, arguments = COMMANDS[name]
    usage = capsys.readouterr().out
    assert all(argument in usage for argument in arguments)
