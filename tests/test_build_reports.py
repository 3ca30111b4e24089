"""Tests for build reports and reject thresholds. All companies and malformed files are synthetic."""

import json
from collections import Counter

import pytest

from tests.compare import collect_sorted_tuples
from tests.markets import document, landed, make_price_csv, make_quote
from valuesieve.operators.fundamentals import TooManyRejects
from valuesieve.plans.builds import build_fundamentals, export_folders
from valuesieve.plans.resumable import resume_stopped_build
from valuesieve.sources.table_folder import TableFolder
from valuesieve.streaming.documents import stream_build_documents

PERIOD_END = "2020-12-31"


@pytest.mark.parametrize("job", [resume_stopped_build, stream_build_documents])
def test_batch_reports_sum_to_expected_totals(spark, market, tmp_path, job):
    files = [
        *(landed(f"{symbol}.json", document()) for symbol in "ABC"),
        landed("D.json", "{"),
    ]
    quotes = [make_quote("A", PERIOD_END, 20.0), make_quote("B", "2016-01-04", 20.0)]
    job(spark, market(document_files=files, daily_prices=quotes), str(tmp_path))
    expected = {"documents_read": 4, "symbols_built": 2, "symbols_skipped": 2}
    expected |= {"rows_built": 4, "rows_priced": 2}
    totals = Counter()
    for path in tmp_path.glob("_reports/*.json"):
        totals.update(
            {metric: json.loads(path.read_text())[metric] for metric in expected}
        )
    assert totals == expected


def test_exceeding_reject_threshold_preserves_previous_export(spark, tmp_path, land):
    def export(max_skipped_share):
        paths = (f"{tmp_path}/{name}" for name in ("documents", "prices", "out"))
        export_folders(spark, *paths, max_skipped_share=max_skipped_share)

    def read_symbols(table_name):
        df = TableFolder.open(spark, f"{tmp_path}/out/{table_name}").read()
        return {symbol for (symbol,) in collect_sorted_tuples(df, "symbol")}

    land({f"prices/{symbol}.csv": make_price_csv({PERIOD_END: 20}) for symbol in "AB"})
    land({"documents/A.json": json.dumps(document()), "documents/B.json": "<html>"})
    export(0.5)
    land({"documents/A.json": "<html>"})
    with pytest.raises(TooManyRejects, match="2 of 2"):
        export(0.5)
    assert (read_symbols("fundamentals_csv"), read_symbols("export_rejects")) == (
        {"A"},
        {"A", "B"},
    )


def test_empty_market_does_not_exceed_reject_threshold(spark, empty_market):
    assert build_fundamentals(spark, empty_market, max_skipped_share=0).isEmpty()
