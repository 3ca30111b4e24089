"""Compare skew-handling operators with brute-force results on groups that span many tasks."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import (
    assert_same_rows,
    collect_rows,
    run_sql_spec,
    collect_sorted_tuples,
)
from tests.markets import make_quote, stored
from valuesieve.distributed import skew, symbol_filters
from valuesieve.distributed.components import connected_components
from valuesieve.distributed.neighbours import nearest_neighbours
from valuesieve.distributed.ranking import exact_medians, with_rank
from valuesieve.operators.history import build_version_history
from valuesieve.operators.prices import find_price_conflicts
from valuesieve.plans.market import market_valuation_rollup
from valuesieve.plans.screens import screen_selected
from valuesieve.sources.tables import read_table
from valuesieve.workspace import small_table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def skewed_values():
    """Generate skewed rows: most share one group and about half have the same value."""
    rng = random.Random(3)
    return [
        (
            f"S{i}",
            rng.choice("aaaaaabc"),
            rng.choice([0.0, float(rng.randrange(-40, 40))]),
        )
        for i in range(900)
    ] + [("ALONE", "d", 5.0), ("LOW", "e", 1.0), ("HIGH", "e", 2.0)]


def test_ranks_are_exact_when_ties_span_partitions(spark):
    rows = skewed_values()
    df = small_table(spark, rows, "symbol STRING, kind STRING, value DOUBLE")
    ranked_df = with_rank(df, "rank", col("value"), spread_by="symbol", group=["kind"])
    assert dict(collect_sorted_tuples(ranked_df, "symbol", "rank")) == {
        symbol: 1
        + sum(
            other_kind == kind and other_value < value
            for _, other_kind, other_value in rows
        )
        for symbol, kind, value in rows
    }


def test_medians_are_exact_and_skip_nulls(spark):
    rows = skewed_values()
    null_rows = [("N", "a", None), ("N", "z", None)]
    df = small_table(
        spark, rows + null_rows, "symbol STRING, kind STRING, value DOUBLE"
    )
    assert dict(collect_sorted_tuples(exact_medians(df, ["kind"], "value"))) == {
        kind: statistics.median(
            value for _, row_kind, value in rows if row_kind == kind
        )
        for kind in "abcde"
    }


def test_median_self_join_works_with_aqe_disabled(spark, odd_market, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rollup_df = market_valuation_rollup(spark, odd_market)
    assert_same_rows(
        collect_rows(rollup_df), run_sql_spec(odd_market, "market_valuation_rollup")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    keys = ["HOT"] * 1500 + [None] * 200 + [f"K{i}" for i in range(300)]
    df = small_table(spark, enumerate(keys), "id INT, symbol STRING")
    lookup_df = small_table(
        spark, [("HOT", 1), ("HOT", 2), ("K1", 3)], "symbol STRING, n INT"
    )
    joined_df = skew.salted_join(
        df, lookup_df, ["symbol"], spread_by="id", how=how, rows_per_task=50
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "symbol", how)
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


def test_salted_left_join_distributes_null_keys_without_matching_them(spark):
    df = small_table(spark, enumerate([None] * 2000 + ["A"]), "id INT, symbol STRING")
    lookup_df = small_table(spark, [(None, 1), ("A", 2)], "symbol STRING, n INT")
    options = {"spread_by": "id", "how": "left", "rows_per_task": 50}
    joined_df = skew.salted_join(df, lookup_df, ["symbol"], **options)
    assert dict(joined_df.groupBy("n").count().collect()) == {None: 2000, 2: 1}
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


@pytest.mark.parametrize(("listed", "broadcast"), [(2, 2), (1, 2), (1, 1)])
def test_symbol_filter_respects_in_list_and_broadcast_limits(
    spark, monkeypatch, listed, broadcast
):
    monkeypatch.setattr(symbol_filters, "MAX_LISTED_SYMBOLS", listed)
    monkeypatch.setattr(symbol_filters, "MAX_BROADCAST_SYMBOLS", broadcast)
    df = small_table(spark, [("A",), ("B",), ("C",)], "symbol STRING")
    symbols_df = df.filter("symbol <> 'C'")
    assert collect_sorted_tuples(symbol_filters.only_symbols(df, symbols_df)) == [
        ("A",),
        ("B",),
    ]
    assert collect_sorted_tuples(symbol_filters.exclude_symbols(df, symbols_df)) == [
        ("C",)
    ]
    symbol_filter = symbol_filters.SymbolFilter(symbols_df)
    counts_df = symbol_filter.aggregated(
        df, lambda filtered_df: filtered_df.groupBy("symbol").count()
    )
    assert collect_sorted_tuples(counts_df) == [("A", 1), ("B", 1)]
    plan = (
        counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert ("BroadcastHashJoin [symbol" in plan) == (listed < 2 <= broadcast)
    # Above the broadcast limit, only the Bloom filter is broadcast.
    assert plan.count("BroadcastHashJoin") == (listed < 2)
    assert ("_word" in plan) == (broadcast < 2)


def test_price_conflicts_match_sql_when_days_span_tasks(spark, market):
    quotes = [make_quote("POLLED", "2020-01-02", float(i % 97)) for i in range(600)]
    quotes += [make_quote("TWO", "2020-01-02", float(i % 2)) for i in range(300)]
    quotes += [make_quote("SAME", "2020-01-02", 1.0)] * 300
    quotes += [
        make_quote("QUIET", "2020-01-02", close) for close in (1.0, 1.0, 4.0, math.nan)
    ]
    data_dir = market(daily_prices=quotes)
    conflicts_df = find_price_conflicts(
        read_table(spark, data_dir, "daily_prices"), rows_per_task=20
    )
    assert_same_rows(
        collect_rows(conflicts_df), run_sql_spec(data_dir, "audit_price_conflicts")
    )


@pytest.mark.parametrize("rows_per_task", [1, 7, 200, 100_000])
def test_version_history_matches_sql_when_period_spans_partitions(
    spark, market, rows_per_task
):
    rng = random.Random(rows_per_task)
    eps_runs = (
        [rng.choice([1.0, 2.0, None])] * rng.choice([1, 1, 1, 2, 90]) for _ in range(60)
    )
    rows = [
        stored(i * i, rng.choice("AAAAB"), "2020-12-31", eps=eps)
        for i, eps in enumerate(itertools.chain(*eps_runs))
    ]
    data_dir = market(stored_periods=[*rows, stored(-1, "QUIET", "2020-12-31")])
    expected = run_sql_spec(data_dir, "store_version_history")
    history_df = build_version_history(
        read_table(spark, data_dir, "stored_periods"), rows_per_task
    )
    assert_same_rows(collect_rows(history_df.select(*expected[0])), expected)


def brute_force_neighbours(points, k):
    for symbol, vector in points.items():
        distances = {
            peer: math.dist(vector, points[peer]) for peer in points if peer != symbol
        }
        closest = sorted(
            (round(distance, 9), peer) for peer, distance in distances.items()
        )
        for rank, (_, peer) in enumerate(closest[:k], start=1):
            yield dict(
                symbol=symbol, place=rank, peer_symbol=peer, distance=distances[peer]
            )


POINT_CLOUDS = {
    "uniform": lambda rng: [rng.random() for _ in range(9)],
    "ties on a grid": lambda rng: [rng.randrange(3) / 10 for _ in range(4)],
    "long tails": lambda rng: [rng.random() ** 30 for _ in range(3)],
    "a third are copies": lambda rng: (
        [0.5, 0.0] if rng.random() < 0.33 else [rng.random(), 0.0]
    ),
    "all alike": lambda rng: [0.0, 0.0],
}


@pytest.mark.parametrize(
    ("cloud", "size", "points_per_cell"),
    [
        *((cloud, 400, 20) for cloud in POINT_CLOUDS),
        ("uniform", 40, 2),
        ("uniform", 3, 20),
    ],
)
def test_nearest_neighbours_are_exact(spark, cloud, size, points_per_cell):
    rng = random.Random(cloud)
    points = {f"S{i}": POINT_CLOUDS[cloud](rng) for i in range(size)}
    df = small_table(spark, points.items(), "symbol STRING, vector ARRAY<DOUBLE>")
    neighbours_df = nearest_neighbours(df, 5, points_per_cell=points_per_cell)
    assert_same_rows(
        collect_rows(neighbours_df), list(brute_force_neighbours(points, 5))
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample([f"C{i}" for i in range(300)], 300)
    edges = [*itertools.pairwise(chain), *itertools.pairwise("XYZX"), ("P", "Q")]
    edges_df = small_table(
        spark, edges + [edge[::-1] for edge in edges], "node STRING, neighbour STRING"
    )
    components = {}
    for node, component_id in collect_sorted_tuples(connected_components(edges_df)):
        components.setdefault(component_id, set()).add(node)
    assert sorted(components.values(), key=len) == [set("PQ"), set("XYZ"), set(chain)]
    assert all(component_id in members for component_id, members in components.items())
