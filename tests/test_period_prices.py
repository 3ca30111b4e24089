"""Tests for partitioning of the period-price join, which determines per-task memory usage."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id, unix_date

from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from valuesieve import workspace
from valuesieve.distributed.symbol_filters import SymbolFilter
from valuesieve.jobs import all_jobs
from valuesieve.operators.fundamentals import build
from valuesieve.operators.prices import with_period_price
from valuesieve.sources.tables import read_documents, read_table


def make_periods_df(spark, num_symbols):
    return spark.range(2 * num_symbols, numPartitions=1).selectExpr(
        "string(id DIV 2) AS symbol",
        "date_from_unix_date(int(id % 2 * 20 + 10)) AS period_end",
    )


def make_quotes_df(spark, num_symbols):
    return spark.range(10 * num_symbols, numPartitions=1).selectExpr(
        "string(id DIV 10) AS symbol",
        "date_from_unix_date(int(id % 10 * 3)) AS price_date",
        "double(id % 10) AS adjusted_close",
    )


@pytest.mark.parametrize("symbols", [300, 1200])
def test_partition_size_stays_bounded_as_symbol_count_grows(
    spark, monkeypatch, symbols
):
    monkeypatch.setattr(workspace, "ROWS_PER_SHUFFLE_TASK", 1000)
    priced_df = with_period_price(
        make_periods_df(spark, symbols), make_quotes_df(spark, symbols)
    )
    actual = collect_sorted_tuples(
        priced_df, unix_date("period_end"), unix_date("price_date"), "price"
    )
    assert actual == [(10, 9, 3.0)] * symbols + [(30, 27, 9.0)] * symbols
    partition_counts_df = priced_df.groupBy(spark_partition_id()).agg(
        count("price").alias("periods")
    )
    assert max(collect_sorted_tuples(partition_counts_df, "periods")) <= (120,)


def test_quotes_are_not_aggregated_before_shuffle(spark):
    priced_df = with_period_price(make_periods_df(spark, 3), make_quotes_df(spark, 3))
    plan = priced_df._jdf.queryExecution().executedPlan().toString()
    _, before_shuffle = re.split(
        r"Exchange hashpartitioning\(symbol#\d+, next_end", plan
    )
    assert "keys=[symbol" not in before_shuffle


@pytest.mark.parametrize("wanted", [0, 2])
def test_filtered_out_quotes_do_not_increase_partition_count(
    spark, monkeypatch, configure, wanted
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(workspace, "ROWS_PER_SHUFFLE_TASK", 100)
    periods_df = make_periods_df(spark, 2)
    symbol_filter = SymbolFilter(
        make_periods_df(spark, wanted).select("symbol").distinct()
    )
    priced_df = with_period_price(
        periods_df, make_quotes_df(spark, 5000), only=symbol_filter
    )
    assert (
        collect_sorted_tuples(priced_df.dropna(), "price")
        == [(3.0,)] * wanted + [(9.0,)] * wanted
    )
    assert priced_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_build_metrics_preserve_price_join_partitioning(
    spark, odd_market, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    quotes_df = read_table(spark, odd_market, "daily_prices")
    monkeypatch.setattr(workspace, "ROWS_PER_SHUFFLE_TASK", quotes_df.count() // 20)
    build_result = build(read_documents(spark, odd_market), quotes_df)
    assert build_result.fundamentals.rdd.getNumPartitions() >= 20


@pytest.mark.parametrize(
    "name", ["rebase_and_rescreen", "daily_valuation", "daily_screen_spells"]
)
def test_job_scales_output_partitions_without_changing_rows(
    spark, odd_market, monkeypatch, name
):
    job = all_jobs()[name]
    expected = collect_rows(job(spark, odd_market))
    monkeypatch.setattr(workspace, "ROWS_PER_SHUFFLE_TASK", 180)
    result_df = workspace.materialize(job(spark, odd_market))
    assert_same_rows(collect_rows(result_df), expected)
    assert result_df.rdd.getNumPartitions() >= 20
