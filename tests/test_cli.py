"""End-to-end tests that operate a deployment through the CLI."""

import json
from datetime import UTC, datetime

import pytest

from clickweir import catalog
from clickweir.cli import main
from clickweir.cli.streams import LIVE_VIEWS
from clickweir.functions.clock import to_epoch_ms
from clickweir.schemas import ERASURE_REQUEST_SCHEMA, HIT_SCHEMA
from clickweir.sources.masters import PRODUCTS
from clickweir.storage.keyed import KeyedTable
from clickweir.storage.partitioned import open_activity_archive
from tests.support import HOUR, at, hit, line, collect_sorted_rows, write_parquet

PRODUCT = 'A,"b, c"'


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that passes each name in `path_options` as `--name=<tmp_path>/name` and returns stdout."""

    def run_command(command, path_options, *extra_args):
        capsys.readouterr()
        main(
            [
                command,
                *(f"--{option}={tmp_path / option}" for option in path_options.split()),
                *extra_args,
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_hits_to_serving_reads(spark, run, tmp_path):
    write_parquet(
        tmp_path / "hits",
        [hit(1, 0, product=PRODUCT), hit(2, 9 * HOUR, "purchase", product=PRODUCT)],
        HIT_SCHEMA,
    )
    assert "words" in run("create-serving", "serving")
    for publication in ("morning", "evening"):
        run("publish", "hits log", "--publication", publication)
        run(
            "speed-layer",
            "log archive serving checkpoint",
            "--drain",
            "--from-beginning",
        )
    assert json.loads(run("offsets", "archive")) == {"weblogs-text": {"0": 4}}
    assert (
        run("compact", "archive", "--as-of=1970-01-01T10:00") == "rewrote 1 folders\n"
    )

    run("refresh", "archive serving", "--as-of=1970-01-01T10:00")
    run("view", "serving output")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "output"))) == [
        (PRODUCT, 0, 0, 0, 2, None, "speed"),
        (PRODUCT, 9 * HOUR, 2, 0, 0, 1, "batch"),
    ]
    assert run("pairs", "serving").count(PRODUCT) == 2

    run(
        "backfill",
        "archive serving ledger",
        "--start=1970-01-01",
        "--end=1970-01-01T06:00",
    )
    assert run("history", "serving", "--product", PRODUCT).count(PRODUCT) == 2
    assert "1970-02-01" in run(
        "daily-batch", "archive work", "--as-of=1970-01-02", "--look-back=24"
    )


def test_speed_and_batch_layers_process_log_files(run, tmp_path):
    (tmp_path / "folders").mkdir()
    (tmp_path / "folders" / "today.tsv").write_text(line(product=PRODUCT))
    run("create-serving", "serving")
    run("text-stream", "folders serving checkpoint", "--drain")
    assert "|speed|" in run("view", "serving")
    run("text-batch", "folders serving")
    assert "|batch|" in run("view", "serving")


def test_queries_are_listed_and_run_by_name(run, tiny_dir):
    assert [entry.split(":")[0] for entry in run("list", "").splitlines()] == list(
        catalog.queries()
    )
    assert "|place|" in run("query", "", "cart_score_top_five", "--data", tiny_dir)
    with pytest.raises(SystemExit):
        run("query", "", "no_such_query", "--data", tiny_dir)


@pytest.fixture
def published(run, tmp_path):
    """Write three recent hits for one visitor to `hits` and publish them to `log`."""
    now_ms = to_epoch_ms(datetime.now(UTC))
    actions = ["page_view", "add_to_cart", "purchase"]
    write_parquet(
        tmp_path / "hits",
        [hit(i, now_ms, action, product=PRODUCT) for i, action in enumerate(actions)],
        HIT_SCHEMA,
    )
    (tmp_path / "products").write_text(f"{PRODUCT}\n")
    run("publish", "hits log", "--publication", "today")


@pytest.mark.parametrize("view", LIVE_VIEWS)
def test_each_stream_updates_its_live_view(run, published, view):
    source = {"brands": "hits products", "sliding": "hits", "sessions": "hits"}.get(
        view, "log"
    )
    run(f"stream-{view}", f"{source} work checkpoint", "--drain")
    assert {"brands": "|A ", "sessions": "|Visitor-1"}.get(view, PRODUCT) in run(
        "live", "work", view
    )


def test_conversions_load_products_tail_and_ddl_commands(
    spark, run, published, tmp_path
):
    run("stream-conversions", "hits work checkpoint", "--drain")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "work" / "conversions"))
    ) == [(1, 2, "Visitor-1", PRODUCT, 0)]
    run("load-products", "products work")
    assert collect_sorted_rows(
        KeyedTable.inside(spark, str(tmp_path / "work"), PRODUCTS).read()
    ) == [(PRODUCT, "A", "b, c", 0, 1)]
    assert run("tail", "log checkpoint", "--drain", "--show=2").count(PRODUCT) == 2
    assert run("cassandra-ddl", "").count("CREATE TABLE") == 6


def test_maintenance_commands_find_no_issues_in_healthy_deployment(
    spark, run, published, tmp_path
):
    run("create-serving", "serving")
    run(
        "speed-layer",
        "log archive serving checkpoint",
        "--drain",
        "--from-beginning",
        "--horizon=24",
    )
    run("refresh", "archive serving")
    run("late-hours", "archive log serving")
    assert run("compact-serving", "serving").count("commit=") == 4
    assert PRODUCT not in run("compare-layers", "serving")
    assert "weblogs" not in run("audit", "archive")
    assert "_" not in run("quarantine", "log work")
    assert run("reconcile", "archive log").replace(" ", "").count("|3|3|0|0|") == 1
    assert run("lag", "archive log").replace(" ", "").count("|3|3|0|NULL|") == 1
    statement = """SELECT sum(cart_score(page_view_count, add_to_cart_count)) AS n
                   FROM activity JOIN stream_activity_by_product USING (product)"""
    assert "|3 " in run("sql", "archive serving", statement)
    archived_rows = collect_sorted_rows(
        open_activity_archive(spark, str(tmp_path / "archive")).read()
    )
    for command in ("remove-replays", "repair"):
        run(command, "archive", f"--new-archive={tmp_path / command}")
        assert (
            collect_sorted_rows(
                open_activity_archive(spark, str(tmp_path / command)).read()
            )
            == archived_rows
        )


def test_handover_erasure_and_expiry_remove_data(run, tmp_path):
    write_parquet(
        tmp_path / "hits",
        [hit(1, product="jam"), hit(2, visitor="Visitor-2", product=PRODUCT)],
        HIT_SCHEMA,
    )
    write_parquet(
        tmp_path / "requests", [(1, "Visitor-1", at(0))], ERASURE_REQUEST_SCHEMA
    )
    run("create-serving", "serving")
    run("publish", "hits log", "--publication", "today")
    run("speed-layer", "log archive serving checkpoint", "--drain", "--from-beginning")
    run("refresh", "archive serving", "--as-of=1970-01-01T01:00")
    run("hand-over", "serving", "--as-of=1970-01-01T01:00")
    assert "jam" not in run("pairs", "serving")
    assert "jam" in run("erase", "requests archive serving work")
    assert "jam" not in run("view", "serving")
    assert run("expire", "archive summary") == "expired 1 folders\n"
    assert run("daily-history", "archive summary").count("|summary|") == 1
    assert json.loads(run("offsets", "archive")) == {"weblogs-text": {"0": 2}}

    run("stream-partitions", "log work checkpoint", "--drain")
    assert "|known" in run("partitions", "work archive")
    run("stream-sliding", "hits work checkpoint", "--drain")
    assert (
        run("live-activity", "work", "--as-of=1970-01-01T00:00:31").count(PRODUCT) == 1
    )
