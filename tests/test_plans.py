"""Tests for physical plan properties that affect performance at scale."""

import re
from types import SimpleNamespace

import pytest

from valuesieve import session
from valuesieve.jobs import all_jobs
from valuesieve.operators.downloads import parse_price_response_lines
from valuesieve.sources.tables import read_table
from valuesieve.workspace import shared_folder

JOBS = all_jobs()


@pytest.fixture
def plan(spark, sample_market, as_on_a_cluster, capsys):
    def explain(job_name):
        JOBS[job_name](spark, sample_market).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "scan_documents",
        "unpivot_line_items",
        "flatten_earnings",
        "join_statements",
        "fiscal_calendar",
        "line_item_growth",
        "audit_dropped_periods",
        "audit_off_calendar_reports",
        "reconcile_quarters_to_year",
    ],
)
def test_documents_are_parsed_once_and_never_shuffled_by_key(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json(") == 1
    assert "hashpartitioning" not in plan_text and "Python" not in plan_text


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "valuation_ratios": 1,
        "documented_ratios": 2,
        "dividend_record": 2,
        "screen_flags": 2,
        "screen_as_of": 2,
        "screen_near_misses": 2,
        "screen_streaks": 2,
        "screen_trailing_year": 2,
        "screen_funnel": 3,
        "screen_threshold_sweep": 3,
        "daily_valuation": 3,
        "audit_price_gaps": 3,
        "daily_screen_spells": 4,
    }.items(),
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert plan_text.count("hashpartitioning") == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan_text)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("eps_growth_ttm")
    assert "EqualTo(frequency,quarterly)" in plan_text
    scanned_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text)[1])
    )
    assert scanned_columns == {
        "row_id",
        "symbol",
        "frequency",
        "period_end",
        "price",
        "eps",
    }


def test_quotes_are_aggregated_without_sorting(plan):
    assert "SortAggregate" not in plan("attach_period_price")


def test_price_text_is_split_once_for_rows_and_rejects(
    spark, sample_market, plan, capsys
):
    parse_price_response_lines(
        read_table(spark, sample_market, "price_responses")
    ).explain("formatted")
    assert capsys.readouterr().out.count("split(replace(body") == 1
    assert "split(" not in plan("parse_price_responses")


def test_null_symbols_bypass_scorecard_join(plan):
    assert "IsNull(symbol)" in plan("watchlist_scorecard")


def test_yearly_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 25, Partial", plan("composite_value_rank"))


def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, configure, tmp_path, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    (tmp_path / "input").write_bytes(bytes(9000))
    monkeypatch.setattr(session, "INPUT_BYTES_PER_SHUFFLE_TASK", 10)
    configure({conf_key: "5"})
    session.tune_shuffle_partitions(spark, str(tmp_path))
    assert spark.conf.get(conf_key) == "5"
    spark.conf.unset(conf_key)
    session.tune_shuffle_partitions(spark, str(tmp_path))
    assert spark.conf.get(conf_key) == "900"


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
