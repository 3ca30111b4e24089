"""Tests for streaming jobs under crashes, restarts and late-arriving data."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tests.compare import (
    assert_same_rows,
    sum_plan_metric,
    collect_rows,
    count_scanned_rows,
    run_sql_spec,
    collect_sorted_tuples,
)
from tests.markets import (
    TABLE_SCHEMAS,
    call,
    day,
    document,
    landed,
    make_price_csv,
    make_quote,
    stored,
)
from valuesieve.distributed.symbol_filters import only_symbols
from valuesieve.jobs import all_jobs
from valuesieve.sources.tables import table_path
from valuesieve.streaming import calls, documents, prices, screen
from valuesieve.streaming.inbox import find_new_rows
from valuesieve.streaming.job import StreamJob
from valuesieve.workspace import small_table

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}


def append_input_file(data_dir, table, *rows):
    """Write the rows to a new Parquet file in an input table's directory."""
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(TABLE_SCHEMAS[table])),
        table_dir / file_name,
    )


def make_batch_df(spark, *rows):
    schema = pa.schema(TABLE_SCHEMAS["stored_periods"])
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


@pytest.fixture
def data(tmp_path):
    return str(tmp_path / "data")


@pytest.mark.parametrize("name", sorted(STREAMING_JOBS))
def test_batch_replay_is_idempotent_after_crash_before_commit(
    spark, odd_market, tmp_path, monkeypatch, name
):
    original_apply = StreamJob._apply
    applied_batch_ids = []

    def crash_after_second_batch(job, batch_df, batch_id):
        original_apply(job, batch_df, batch_id)
        applied_batch_ids.append(batch_id)
        if len(applied_batch_ids) == 2:
            raise InterruptedError

    monkeypatch.setattr(StreamJob, "_apply", crash_after_second_batch)
    monkeypatch.setattr(StreamJob, "batches_per_compaction", 2)
    with pytest.raises(StreamingQueryException):
        STREAMING_JOBS[name](spark, odd_market, str(tmp_path))
    result_df = STREAMING_JOBS[name](spark, odd_market, str(tmp_path))
    assert applied_batch_ids == [0, 1, 1, 2]
    assert_same_rows(collect_rows(result_df), run_sql_spec(odd_market, name))


def test_late_quote_can_raise_quarterly_low(spark, data, tmp_path):
    append_input_file(
        data,
        "daily_prices",
        make_quote("A", "2020-10-01", 5.0),
        make_quote("A", "2020-12-31", 9.0),
    )

    def collect_bars():
        return collect_sorted_tuples(
            prices.stream_quarterly_price_bars(spark, data, str(tmp_path))
        )

    assert collect_bars() == [("A", day("2020-10-01"), 2, 5, 9, 5, 9)]
    append_input_file(
        data,
        "daily_prices",
        make_quote("A", "2020-10-01", 7.0),
        make_quote("A", "2020-12-31", 1.0),
    )
    assert collect_bars() == [("A", day("2020-10-01"), 2, 7, 9, 7, 9)]


def test_late_prior_year_removes_symbol_from_screen(spark, data, tmp_path):
    rows = [stored(5, "A", "2018-12-31", eps=1.6), stored(6, "A", "2020-12-31")]
    append_input_file(data, "stored_periods", *rows)

    def collect_screen():
        return collect_sorted_tuples(
            screen.stream_current_screen(spark, data, str(tmp_path)), "symbol", "row_id"
        )

    assert collect_screen() == [("A", 6)]
    append_input_file(data, "stored_periods", stored(1, "A", "2020-12-31", eps=0.1))
    assert collect_screen() == [("A", 6)]
    append_input_file(data, "stored_periods", stored(2, "A", "2019-12-31", eps=3.0))
    assert collect_screen() == []


def test_latest_two_years_handles_random_dates_and_restatements(spark):
    rng, rows, expected = random.Random(5), [], []
    row_ids = iter(rng.sample(range(10_000), 10_000))
    for symbol in map(str, range(600)):
        span_days = rng.choice([1, 3, 400, 12_000, dt.date.max.toordinal()])
        start_ordinal = rng.randint(1, dt.date.max.toordinal() - span_days + 1)
        period_ends = [
            dt.date.fromordinal(start_ordinal + rng.randrange(span_days))
            for _ in range(6)
        ]
        versions = [
            (end, next(row_ids))
            for end in rng.choices(period_ends, k=rng.randint(1, 12))
        ]
        rows += [stored(row_id, symbol, end.isoformat()) for end, row_id in versions]
        *_, previous, latest = None, *dict(sorted(versions)).values()
        expected.append((symbol, latest, previous))
    result_df = screen.get_latest_two_years(make_batch_df(spark, *rows))
    previous_id = col("previous.row_id").alias("previous_id")
    assert collect_sorted_tuples(
        result_df, "symbol", "newest.row_id", previous_id
    ) == sorted(expected)


def test_restatements_are_aggregated_in_jvm_before_shuffle(spark):
    single_row_df = make_batch_df(spark, stored(0, "A", "2020-12-31"))
    row_ids = explode(sequence(lit(1), lit(20_000)))
    years_df = screen.get_latest_two_years(single_row_df.withColumn("row_id", row_ids))
    assert sum_plan_metric(years_df, "Exchange", "shuffleRecordsWritten") == 1
    assert collect_sorted_tuples(years_df, "newest.row_id", "previous.period_end") == [
        (20_000, None)
    ]


def test_restated_prior_year_eps_adds_symbol_to_screen(spark, data, tmp_path):
    rows = [stored(5, "A", "2019-12-31", eps=3.0), stored(6, "A", "2020-12-31")]
    append_input_file(data, "stored_periods", *rows)
    assert screen.stream_current_screen(spark, data, str(tmp_path)).isEmpty()
    updates = [
        stored(7, "A", "2019-12-31", eps=1.6),
        stored(8, "A", "2018-12-31", eps=9.0),
    ]
    append_input_file(data, "stored_periods", *updates)
    screen_df = screen.stream_current_screen(spark, data, str(tmp_path))
    assert collect_sorted_tuples(screen_df, "symbol", "row_id") == [("A", 6)]


def test_newer_document_without_periods_deletes_symbol_rows(spark, data, tmp_path):
    unjoinable_document = document()
    unjoinable_document["Earnings"] = document(["2001-12-31"], ["2001-12-31"])[
        "Earnings"
    ]
    append_input_file(data, "document_responses", call(1, "A", document()))
    assert documents.stream_refresh_periods(spark, data, str(tmp_path)).count() == 2
    append_input_file(data, "document_responses", call(3, "A", unjoinable_document))
    append_input_file(data, "document_responses", call(2, "A", document()))
    assert documents.stream_refresh_periods(spark, data, str(tmp_path)).isEmpty()


def test_calls_join_within_one_hour_inclusive_in_either_order(spark, data, tmp_path):
    append_input_file(data, "document_responses", call(1, "A", "x", seconds=0.5))
    append_input_file(data, "price_responses")
    assert calls.stream_paired_downloads(spark, data, str(tmp_path)).isEmpty()
    offsets = {1: -3599.6, 2: -3599.5, 3: 3600.5, 4: 3600.6}
    boundary_calls = [
        call(fetch_id, "A", "x", seconds) for fetch_id, seconds in offsets.items()
    ]
    append_input_file(data, "price_responses", *boundary_calls, *boundary_calls)
    append_input_file(data, "price_responses", *boundary_calls)
    pairs_df = calls.stream_paired_downloads(spark, data, str(tmp_path))
    assert collect_sorted_tuples(pairs_df, "price_fetch_id") == [(2,), (3,)]


def test_calls_join_exactly_once_at_any_time_of_day(spark, data, tmp_path):
    all_day_calls = [call(n, "A", "x", seconds=3000 * n) for n in range(40)]
    append_input_file(data, "document_responses", *all_day_calls)
    append_input_file(data, "price_responses", *all_day_calls)
    pairs_df = calls.stream_paired_downloads(spark, data, str(tmp_path))
    expected = [(a, b) for a in range(40) for b in range(40) if abs(a - b) <= 1]
    assert (
        sorted(collect_sorted_tuples(pairs_df, "document_fetch_id", "price_fetch_id"))
        == expected
    )


def test_single_file_table_can_change_between_runs(spark, market, tmp_path):
    responses = [
        call(n, "AB"[n], make_price_csv({"2020-01-02": n}, footer=True))
        for n in range(2)
    ]
    for count in (1, 2, 2):
        data_dir = market(price_responses=responses[:count])
        assert (
            prices.stream_price_upserts(spark, data_dir, str(tmp_path)).count() == count
        )
    assert spark.read.parquet(f"{tmp_path}/inbox/price_responses").count() == 2


def test_find_new_rows_shuffles_only_new_rows(spark):
    def make_string_df(*rows):
        return small_table(spark, rows, "first STRING, second STRING")

    common_df = make_string_df().union(
        spark.range(5000).select(F.hex("id"), lit("body"))
    )
    ingested_df = common_df.union(make_string_df(("A", None), ("B", "b"), ("gone", "")))
    source_df = common_df.union(
        make_string_df((None, "A"), *[("B", "b")] * 3, (None, None))
    )
    assert collect_sorted_tuples(find_new_rows(source_df, ingested_df)) == [
        (None, None),
        (None, "A"),
        *[("B", "b")] * 2,
    ]
    assert (
        sum_plan_metric(
            find_new_rows(source_df, ingested_df), "Exchange", "shuffleRecordsWritten"
        )
        <= 6
    )


def test_document_batch_prunes_price_history_scan(spark, data, tmp_path, monkeypatch):
    def filter_and_record_scan(histories_df, symbols_df):
        scan_counts.append(count_scanned_rows(only_symbols(histories_df, symbols_df)))
        return only_symbols(histories_df, symbols_df)

    scan_counts = []
    expected_prices = {f"S{n}": n for n in range(0, 30_000, 3000)}
    monkeypatch.setattr(documents, "only_symbols", filter_and_record_scan)
    append_input_file(
        data,
        "daily_prices",
        *(make_quote(f"S{n}", "2020-12-31", float(n)) for n in range(30_000)),
    )
    append_input_file(
        data,
        "document_files",
        *(landed(f"{symbol}.json", document()) for symbol in expected_prices),
    )
    result_df = documents.stream_build_documents(spark, data, str(tmp_path))
    assert dict(collect_sorted_tuples(result_df, "symbol", "price")) == expected_prices
    assert 0 < sum(scan_counts) < 0.05 * 30_000


def test_restart_detects_change_to_any_price_file(spark, data, tmp_path):
    for symbol in "AB":
        append_input_file(data, "daily_prices", make_quote(symbol, "2020-12-31", 20.0))
    append_input_file(data, "document_files", landed("A.json", document()))
    documents.stream_build_documents(spark, data, str(tmp_path))
    updated_prices = pa.Table.from_pylist([make_quote("B", "2020-12-31", 30.0)])
    pq.write_table(updated_prices, Path(table_path(data, "daily_prices"), "1.parquet"))
    append_input_file(data, "document_files", landed("B.json", document()))
    result_df = documents.stream_build_documents(spark, data, str(tmp_path))
    assert dict(collect_sorted_tuples(result_df, "symbol", "price")) == {
        "A": 20,
        "B": 30,
    }


def test_period_batch_screens_only_affected_symbols(spark, data, tmp_path):
    prior_year_rows = (stored(n, f"S{n}", "2019-12-31", eps=1.6) for n in range(900))
    append_input_file(data, "stored_periods", *prior_year_rows)
    assert screen.stream_current_screen(spark, data, str(tmp_path)).isEmpty()
    append_input_file(
        data,
        "stored_periods",
        *(stored(900 + n, f"S{n}", "2020-12-31") for n in range(150)),
    )
    assert screen.stream_current_screen(spark, data, str(tmp_path)).count() == 150
    last_write_path = screen.CurrentScreen(spark, str(tmp_path)).verdicts.live_writes()[
        -1
    ]
    assert spark.read.parquet(last_write_path).count() == 150
