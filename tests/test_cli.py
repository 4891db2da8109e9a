"""End-to-end CLI tests, from a page archive to the reports. The chat messages are synthetic."""

import json
import logging

from fragledger.cli import main
from fragledger.jobs.serving import STATS
from fragledger.reporting import report
from fragledger.schemas import LOG_SCHEMA
from fragledger.sources.store import Store, Table
from fragledger.streaming.log_views import ErrorBursts
from tests.support import (
    MINUTE,
    collect_by_key,
    make_df,
    make_message_id,
    format_kill_line,
    collect_rows,
)


def run(command, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    main([*command.split(), *flags])


def load_channel(base_dir):
    lines = [
        format_kill_line("Red/Ana", "Blue/Bo"),
        format_kill_line("Red/Ana", "Blue/Cy", hora=None),
    ]
    page = [
        {"id": str(make_message_id(n * MINUTE)), "content": line}
        for n, line in enumerate(lines)
    ]
    (base_dir / "page.json").write_text(json.dumps(page))
    run("load-pages", archive=base_dir / "page.json", target=base_dir / "messages")
    return base_dir / "messages"


def test_builds_reports_from_archive(spark, tmp_path, capsys):
    feed_dir = tmp_path / "feed"
    reports_dir = tmp_path / "reports"
    run("configure", tables=feed_dir, start_id=0, stop_id=make_message_id(MINUTE) + 1)
    run("sync", messages=load_channel(tmp_path), tables=feed_dir)
    run("control-page", tables=feed_dir, target=reports_dir)
    run("dashboard", tables=feed_dir, target=reports_dir, left="Red", right="Blue")

    stdout = capsys.readouterr().out
    assert "STOPPED" in stdout and "1m 00s" in stdout
    versus_df = Store(spark, str(reports_dir)).read(
        Table("versus", "nick STRING, side STRING")
    )
    sides = collect_by_key(versus_df.select("nick", "side"))
    assert sides == {"Ana": ("left",), "Bo": ("right",), "Cy": ("right",)}


def test_producer_processor_and_view_run_separately(spark, tmp_path):
    topic_dir = tmp_path / "topic"
    tables_dir = tmp_path / "tables"
    view_dir = tmp_path / "view"
    run(
        "publish",
        messages=load_channel(tmp_path),
        topic=topic_dir,
        state=tmp_path / "p",
        start_id=0,
    )
    run(
        "consume --once --strict",
        topic=topic_dir,
        tables=tables_dir,
        checkpoint=tmp_path / "checkpoint",
    )
    run("watch players --once", topic=topic_dir, target=view_dir)

    assert set(collect_by_key(Store(spark, str(tables_dir)).read(STATS))) == {
        "Ana",
        "Bo",
    }
    assert set(collect_by_key(Store(spark, str(view_dir)).read(STATS))) == {
        "Ana",
        "Bo",
        "Cy",
    }


def test_rewind_and_reset(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    messages_dir = load_channel(tmp_path)
    run("rewind", messages=messages_dir, tables=feed_dir, start_id=make_message_id(0))
    assert set(collect_by_key(Store(spark, str(feed_dir)).read(STATS))) == {"Ana", "Cy"}

    run("configure", tables=feed_dir, start_id=0, stop_id=make_message_id(MINUTE))
    run("reset", messages=messages_dir, tables=feed_dir)
    assert set(collect_by_key(Store(spark, str(feed_dir)).read(STATS))) == {"Ana", "Bo"}


def test_watch_logs_detects_error_bursts_in_job_logs(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "fragledger"):
        report("db_error")
    logs_df = make_df(
        spark, [(n, "consumer", caplog.messages[0]) for n in range(5)], LOG_SCHEMA
    )
    logs_df.write.parquet(f"{tmp_path}/logs")

    run("watch-logs --once", log_folder=tmp_path / "logs", target=tmp_path / "bursts")

    bursts_df = Store(spark, f"{tmp_path}/bursts").read(ErrorBursts.table)
    assert collect_rows(bursts_df.drop("window_start")) == [("consumer", 5, 5)] * 5


def test_query_command_saves_result(spark, small_dir, tmp_path):
    run("query recent_kills", data=small_dir, save=tmp_path / "result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 30
