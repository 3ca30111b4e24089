"""Check that storage layouts and filters limit the amount of data scanned and shuffled."""

import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_date, lpad, spark_partition_id

from tests.compare import sum_plan_metric, count_scanned_rows, collect_sorted_tuples
from tests.markets import day, landed, make_quote, stored, write_market
from valuesieve import workspace
from valuesieve.distributed import symbol_filters
from valuesieve.distributed.bloom import BloomFilter
from valuesieve.distributed.symbol_filters import (
    SymbolFilter,
    covering_ranges,
    only_symbols,
)
from valuesieve.operators.prices import day_prices
from valuesieve.plans import publishing
from valuesieve.sources.table_folder import TableFolder
from valuesieve.sources.tables import read_documents
from valuesieve.workspace import materialize, small_table

STORED_SYMBOL_COUNT = 1_500_000


def symbol_from_id():
    return lpad(col("id").cast("string"), 7, "0").alias("symbol")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("two stores")
    periods = [
        stored(1, "A", "2019-12-31", eps=1.0),
        stored(2, "A", "2020-12-31", eps=4.0),
    ]
    periods += [stored(3, "A", "2018-12-31", eps=9.0, filing_date=day("2021-02-15"))]
    periods += [stored(4, "B", "2020-12-31", eps=-1.0)]
    closes = {
        "2020-01-29": 99.0,
        "2020-01-30": 8.0,
        "2021-01-29": 16.0,
        "2021-03-01": 48.0,
    }
    quotes = [
        make_quote(symbol, *close) for symbol in "ABC" for close in closes.items()
    ]
    data_dir = write_market(base_dir, stored_periods=periods, daily_prices=quotes)
    publishing.valuation_bands(spark, data_dir, f"{base_dir}/out")
    return f"{base_dir}/out"


def test_bucketed_stores_join_without_shuffle(spark, stores, as_on_a_cluster):
    bands_df = publishing.bands_from_stores(spark, stores)
    assert "SortMergeJoin" in get_executed_plan(
        bands_df
    ) and "Exchange" not in get_executed_plan(bands_df)
    assert collect_sorted_tuples(bands_df) == [
        ("A", 3, day("2021-03-01"), 12, 8, 12, 16, 3, 0.5, 1, 3),
        ("B", 1, day("2021-03-01"), -48, None, None, None, 3, 3, 3, 3),
    ]


def test_single_symbol_query_prunes_buckets_after_catalog_reset(
    spark, stores, as_on_a_cluster
):
    expected = collect_sorted_tuples(publishing.bands_from_stores(spark, stores))[:1]
    for table_name in re.findall(
        r"valuesieve_\w+",
        get_executed_plan(publishing.bands_from_stores(spark, stores)),
    ):
        spark.sql(f"DROP TABLE {table_name}")
    bands_df = publishing.bands_from_stores(spark, stores, "A")
    assert get_executed_plan(bands_df).count("SelectedBucketsCount: 1 out of 4") == 2
    assert (
        "Exchange" not in get_executed_plan(bands_df)
        and collect_sorted_tuples(bands_df) == expected
    )
    prices_df = TableFolder.open(spark, f"{stores}/price_store").read()
    quarter_df = prices_df.filter(
        "symbol = 'A' AND price_year = 2021 AND price_quarter = 1"
    )
    assert sum_plan_metric(quarter_df, "Scan parquet", "numPartitions") == 1
    assert collect_sorted_tuples(quarter_df, "price") == [(16,), (48,)]


def test_bucket_count_scales_with_quotes_and_matches_across_stores(
    spark, market, tmp_path, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(publishing, "ROWS_PER_BUCKET", 20)
    symbols = sorted(f"S{n}" for n in range(200))
    out_dir = str(tmp_path)
    periods = [
        stored(n, symbol, "2019-12-31", eps=2.0) for n, symbol in enumerate(symbols)
    ]
    quotes = [make_quote(symbol, "2020-06-01", 8.0) for symbol in symbols]
    data_dir = market(stored_periods=periods, daily_prices=quotes)
    publishing.publish_fundamentals_store(spark, data_dir, out_dir)
    publishing.publish_price_store(spark, data_dir, out_dir)
    bands_df = publishing.bands_from_stores(spark, out_dir)
    assert get_executed_plan(bands_df).count("SelectedBucketsCount: 16 out of 16") == 2
    assert "Exchange" not in get_executed_plan(bands_df)
    assert collect_sorted_tuples(bands_df, "symbol", "median_pe") == [
        (symbol, 4) for symbol in symbols
    ]


def test_price_store_aggregation_limits_rows_per_task(spark, market, monkeypatch):
    partition_sizes = []

    def spy_day_prices(quotes_df, *args):
        partition_sizes.extend(
            collect_sorted_tuples(
                quotes_df.groupBy(spark_partition_id()).count(), "count"
            )
        )
        return day_prices(quotes_df, *args)

    monkeypatch.setattr(workspace, "ROWS_PER_SHUFFLE_TASK", 50)
    monkeypatch.setattr(publishing, "day_prices", spy_day_prices)
    quotes = [
        make_quote(f"S{n}", "2020-06-01", close)
        for n in range(1000)
        for close in (1.0, 2.0)
    ]
    store_df = publishing.publish_price_store(spark, market(daily_prices=quotes))
    assert collect_sorted_tuples(store_df, "price", "quote_rows") == [(2, 2)] * 1000
    assert max(partition_sizes) <= (100,)


def test_fundamentals_store_does_not_require_price_table(spark, market, tmp_path):
    data_dir = market(stored_periods=[stored(1, "A", "2019-12-31")])
    periods_df = spark.read.parquet(f"{data_dir}/stored_periods.parquet")
    periods_df.write.parquet(f"{tmp_path}/stored_periods.parquet")
    assert collect_sorted_tuples(
        publishing.publish_fundamentals_store(spark, str(tmp_path)), "row_id"
    ) == [(1,)]


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    table = TableFolder(
        spark, str(tmp_path_factory.mktemp("store")), cluster_by="symbol"
    )
    table.replace(
        spark.range(STORED_SYMBOL_COUNT).select(
            symbol_from_id(), col("id").alias("body")
        )
    )
    return table


def test_random_symbol_lookup_scans_under_ten_percent_of_store(spark, large_store):
    ids = sorted(random.Random(0).sample(range(STORED_SYMBOL_COUNT), 1000))
    symbols_df = small_table(spark, [(f"{n:07d}",) for n in ids], "symbol STRING")
    filtered_df = only_symbols(large_store.read(), symbols_df)
    assert count_scanned_rows(filtered_df) < 0.1 * STORED_SYMBOL_COUNT
    assert [body for _, body in collect_sorted_tuples(filtered_df)] == ids


def test_contiguous_symbol_lookup_scans_few_extra_rows(spark, large_store):
    ids_df = spark.range(10_000).union(spark.range(900_000, 910_000))
    symbols_df = materialize(ids_df.select(symbol_from_id()))
    filtered_df = only_symbols(large_store.read(), symbols_df)
    assert count_scanned_rows(filtered_df) < 20_600
    assert collect_sorted_tuples(filtered_df, "symbol") == collect_sorted_tuples(
        symbols_df
    )


def test_clustered_table_files_have_disjoint_key_ranges(large_store):
    files = sorted(pq.ParquetDataset(*large_store.live_writes()).files)
    bodies = [
        body
        for file in files
        for body in pq.ParquetFile(file).read()["body"].to_pylist()
    ]
    assert len(files) > 1 and bodies == list(range(STORED_SYMBOL_COUNT))


def test_symbol_filter_is_pushed_down_to_document_scan(spark, market, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    data_dir = market(document_files=[landed(f"{symbol}.json", "") for symbol in "ABC"])
    symbols_df = small_table(spark, [("A",), ("C",), ("it's ${x}\\",)], "symbol STRING")
    documents_df = read_documents(spark, data_dir, only=symbols_df)
    assert "In(file_name, [A.json,C.json," in get_executed_plan(documents_df)
    assert collect_sorted_tuples(documents_df, "symbol") == [("A",), ("C",)]


@given(st.sets(st.text(max_size=3)), st.integers(1, 4))
def test_covering_ranges_respect_limit_and_cover_each_symbol_once(symbols, max_ranges):
    ranges = covering_ranges(((symbol, symbol) for symbol in symbols), max_ranges)
    assert len(ranges) == min(max_ranges, len(symbols))
    assert all(
        sum(low <= symbol <= high for low, high in ranges) == 1 for symbol in symbols
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter(spark.range(50_000).select(symbol_from_id()), "symbol", 50_000)
    candidates_df = bloom.candidates(
        spark.range(250_000).select("id", symbol_from_id())
    )
    assert candidates_df.filter("id < 50000").count() == 50_000
    assert candidates_df.filter("id >= 50000").count() < 0.02 * 200_000


def test_bloom_filter_reduces_shuffle_above_broadcast_limit(spark, monkeypatch):
    symbols_df = materialize(spark.range(0, 2_100_000, 10).select(symbol_from_id()))
    close = col("id").cast("double").alias("adjusted_close")
    quotes_df = spark.range(2_100_000).select(
        symbol_from_id(), current_date().alias("price_date"), close
    )

    def run_aggregation():
        daily_prices_df = SymbolFilter(symbols_df).aggregated(quotes_df, day_prices)
        checksum_df = daily_prices_df.agg(count("*"), F.sum("price"))
        return (
            sum_plan_metric(checksum_df, "Exchange", "shuffleRecordsWritten"),
            checksum_df.collect(),
        )

    shuffle_records, rows = run_aggregation()
    monkeypatch.setattr(symbol_filters, "MAX_USEFUL_KEYS", 0)
    shuffle_records_without_bloom, rows_without_bloom = run_aggregation()
    assert rows == rows_without_bloom == [(210_000, sum(range(0, 2_100_000, 10)))]
    assert shuffle_records < 0.25 * shuffle_records_without_bloom
