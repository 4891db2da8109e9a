"""Tests for the physical plan properties that jobs need in order to scale to a large cluster."""

import re

import pytest

from fragledger.operators import messages
from fragledger.operators.joins import look_up
from fragledger.plans.catalog import QUERIES
from fragledger.sources import tables
from fragledger.workspace import materialize
from tests.support import get_executed_plan


@pytest.fixture
def plan(spark, small_dir):
    return lambda name: get_executed_plan(QUERIES[name](spark, small_dir))


def test_id_range_filter_is_pushed_down_to_typed_message_scan(spark, small_dir):
    typed_df = materialize(
        messages.with_message_id(tables.chat_messages(spark, small_dir))
    )
    executed_plan = get_executed_plan(
        messages.filter_id_range(messages.valid_messages(typed_df), 10, 20)
    )
    assert (
        "GreaterThan(msg_id,10)" in executed_plan
        and "LessThan(msg_id,20)" in executed_plan
    )


def test_clan_filter_is_pushed_down(plan):
    assert "PushedFilters: [In(clan" in plan("clan_totals")


def test_message_count_prunes_text_columns(plan):
    assert "ReadSchema: struct<id:string>" in plan("session_cursors")


def test_player_rivals_reads_only_event_key_columns(plan):
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan("player_rivals"))[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "msg_id",
        "hora",
        "nick_kill",
        "nick_death",
    ]


def test_player_stats_scans_once_and_range_partitions_by_player(plan):
    executed_plan = plan("player_stats")
    assert (
        executed_plan.count("FileScan"),
        executed_plan.count("Exchange rangepartitioning(nick"),
    ) == (1, 1)
    assert "Window" not in executed_plan


def test_lookup_against_own_aggregate_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(20_000).selectExpr(
        "id", "if(id % 20 = 0, id, NULL) AS clan"
    )

    joined_df = look_up(skewed_df, skewed_df.groupBy("clan").count(), ["clan"])

    assert len(joined_df.collect()) == 20_000
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)


def test_log_tail_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit.*Partial", plan("log_tail"))


def test_filters_do_not_duplicate_json_parsing(plan):
    assert plan("unmatched_sample").count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    ["extract_kills", "message_page", "session_summaries", "session_player_stats"],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(plan, name):
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan(name))


def test_extract_kills_does_not_shuffle_small_input(plan):
    assert "Exchange" not in plan("extract_kills")


@pytest.mark.parametrize(
    "name, narrowed_scan",
    [
        ("recent_kills", r"PushedFilters: \[.*GreaterThanOrEqual\(msg_id"),
        (
            "message_page",
            r"(?s)\A((?!Exchange).)*concat_ws((?!Exchange).)*BroadcastHashJoin",
        ),
        ("clan_versus_timeline", r"(?s)LeftSemi, BuildRight((?!Exchange).)*FileScan"),
    ],
)
def test_selective_queries_filter_large_table_before_shuffle(
    spark, small_dir, monkeypatch, name, narrowed_scan
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        "fragledger.operators.wars.clan_versus_timeline", lambda df, *_: df
    )
    assert re.search(
        narrowed_scan, get_executed_plan(QUERIES[name](session, small_dir))
    )
