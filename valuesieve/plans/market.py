"""Jobs that compute market-wide rankings, distributions and peer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, row_number

from valuesieve.distributed.neighbours import nearest_neighbours
from valuesieve.operators import market, prices, similarity
from valuesieve.operators.universe import filter_common_stocks
from valuesieve.plans._inputs import read_years
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.tables import read_table

# Searching half the radius gives about 97% recall of the true nearest neighbours.
MAX_SIMILARITY_DISTANCE = 0.5


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's profile: the exact market-wide percentiles of its nine metrics."""
    return market.compute_percentile_profiles(read_years(spark, data_dir))


def composite_value_rank(
    spark: SparkSession, data_dir: str, top_n: int = 25
) -> DataFrame:
    """Return each year's top common stocks by composite rank on P/E, P/B and return on equity."""
    annual_periods = filter_common_stocks(
        read_years(spark, data_dir), read_table(spark, data_dir, "tickers")
    )
    return market.rank_by_value(annual_periods, top_n)


def market_valuation_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write median valuations and screen passes by exchange and year, with subtotals."""
    tickers = read_table(spark, data_dir, "tickers")
    rollup = market.valuation_rollup(read_years(spark, data_dir), tickers)
    return Outputs(spark, out_dir).publish("valuation_rollup", rollup)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each screen metric's quantiles per year, to help choose thresholds."""
    return market.compute_metric_quantiles(read_years(spark, data_dir))


def approx_priced_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price feed's distinct symbol count for each month and its trailing year."""
    return prices.compute_monthly_coverage(read_table(spark, data_dir, "daily_prices"))


def rank_by_similarity(
    spark: SparkSession, data_dir: str, anchor_symbol: str | None = None
) -> DataFrame:
    """Rank the screened stocks by similarity to an anchor stock, which defaults to the largest."""
    candidates = similarity.scaled_candidates(read_years(spark, data_dir))
    return similarity.rank_by_similarity(candidates, anchor_symbol)


def nearest_peers(spark: SparkSession, data_dir: str, num_peers: int = 5) -> DataFrame:
    """Find each screened stock's exact nearest neighbours among the screened stocks."""
    return nearest_neighbours(
        similarity.scaled_candidates(read_years(spark, data_dir)), num_peers
    )


def peer_groups(spark: SparkSession, data_dir: str, num_peers: int = 3) -> DataFrame:
    """Group screened stocks into connected components of the mutual nearest-neighbour graph."""
    candidates = similarity.scaled_candidates(read_years(spark, data_dir))
    neighbours = nearest_neighbours(candidates, num_peers)
    return similarity.peer_groups(candidates.select("symbol"), neighbours)


def approx_similar_stocks(
    spark: SparkSession,
    data_dir: str,
    num_peers: int = 10,
    radius_factor: float = MAX_SIMILARITY_DISTANCE,
) -> DataFrame:
    """Find approximate nearest neighbours for every stock in the market by percentile profile."""
    profiles = metric_percentiles(spark, data_dir)
    vectors = profiles.withColumn("vector", array(*market.PROFILE_COLUMNS))
    # Many percentile distances differ only by rounding error; rank on the full-precision values.
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy("distance", "peer_symbol")
    )
    return nearest_neighbours(vectors, num_peers, reach=radius_factor).withColumn(
        "place", rank
    )
