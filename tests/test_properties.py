"""Tests for invariants of the fundamentals that hold for any input values."""

import json
import math
import random

import pytest

from tests.compare import collect_sorted_tuples
from tests.markets import make_edge_case_market
from valuesieve.plans.builds import build_fundamentals
from valuesieve.plans.valuation import (
    documented_ratios,
    eps_growth_peg,
    valuation_ratios,
)

MARKET = make_edge_case_market(seed=2)


def reverse_json_keys(file):
    try:
        doc = json.loads(
            file["body"], object_pairs_hook=lambda pairs: dict(reversed(pairs))
        )
    except ValueError:
        return file
    return file | {"body": json.dumps(doc)}


def test_build_is_invariant_to_input_order_duplicate_quotes_and_other_symbols(
    spark, market
):
    files = MARKET["document_files"]
    quotes = MARKET["daily_prices"]
    full_df = build_fundamentals(
        spark, market(document_files=files, daily_prices=quotes)
    )

    subset_files = [reverse_json_keys(file) for file in files[::-2]]
    shuffled_quotes = random.Random(0).sample(quotes * 2, 2 * len(quotes))
    subset_df = build_fundamentals(
        spark, market(document_files=subset_files, daily_prices=shuffled_quotes)
    )

    subset_file_names = {file["file_name"] for file in subset_files}
    expected = [
        row
        for row in collect_sorted_tuples(full_df)
        if f"{row[0]}.json" in subset_file_names
    ]
    assert expected and collect_sorted_tuples(subset_df) == expected


@pytest.mark.parametrize("job", [valuation_ratios, eps_growth_peg, documented_ratios])
def test_ratios_stay_finite_for_extreme_float_values(spark, market, job):
    rng = random.Random(0)
    extremes = [1.7e308, -1.7e308, 5e-324, 0.0, 1.0]
    rows = [
        {
            column: rng.choice(extremes) if isinstance(x, float) else x
            for column, x in row.items()
        }
        for row in MARKET["stored_periods"]
    ]
    results = collect_sorted_tuples(job(spark, market(stored_periods=rows)))
    assert all(math.isfinite(x) for row in results for x in row if isinstance(x, float))
