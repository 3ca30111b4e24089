"""Sample a corpus so that its tokens match target shares in several dimensions at once.

Tokens are summed per cell, i.e. per combination of categories such as source, language and topic.
Iterative proportional fitting, or raking (Deming and Stephan, 1940), then finds one factor per
category such that every category meets its target share when documents are sampled with probability
equal to the product of their cell's factors. Probabilities are capped at 1, so no document repeats.

Targets map each column to weights for its values, cast to strings: either a mapping or a DataFrame
of ``category`` and ``weight``. ``None`` covers null and all unlisted values together. Categories
and non-empty cells are stored as DataFrames, so there is no limit on their cardinality.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    struct,
    substr,
    when,
)

from valuesieve.distributed.skew import salted_join
from valuesieve.llm.frames import lot, to_numpy_columns
from valuesieve.workspace import materialize, small_table

Weights = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Weights]

# Tables up to this size are broadcast and raked in memory. Larger ones use distributed joins, with
# the same result.
IN_MEMORY_ROWS = 200_000
TOKEN_SHARE = 0.5
_MAX_SWEEPS = 500
_GAP_WARNING_THRESHOLD = 0.01
_TOLERANCE = 1e-9
# Keeps a cell's factor product finite when it is fully sampled and still below target.
_MAX_PRODUCT = 1e6
# Category keys are prefixed with a marker, which reserves the empty key for ``None``.
_MARK, _UNNAMED = "=", ""
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _KeyedTable:
    """A materialized lookup table of ``size`` rows, unique on ``key``."""

    rows: DataFrame
    key: list[str]
    size: int

    @classmethod
    def of(cls, rows: DataFrame, *key: str) -> _KeyedTable:
        materialized = materialize(rows)
        return cls(materialized, list(key), materialized.count())

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Left join onto ``rows``: broadcast if small, otherwise salt skewed keys by ``lot``."""
        if self.size <= IN_MEMORY_ROWS:
            return rows.join(broadcast(self.rows), self.key, "left")
        return salted_join(rows, self.rows, self.key, spread_by="lot", how="left")


@dataclass(frozen=True)
class Mixture:
    """The fitted sampling ``probability`` of each cell, and a report of token counts by category.

    In the report, ``expected`` differs from ``target`` where the corpus cannot meet the targets.
    ``gap`` is the fraction of sampled tokens in the wrong categories, for the worst dimension.
    """

    targets: Targets
    weights: Mapping[str, _KeyedTable]
    cells: _KeyedTable
    report: DataFrame
    gap: float


def _category_key(column: str) -> Column:
    return coalesce(concat(lit(_MARK), col(column).cast("string")), lit(_UNNAMED))


def _category_keys(columns: Iterable[str], names: Iterable[str]) -> list[Column]:
    return [
        _category_key(column).alias(name)
        for column, name in zip(columns, names, strict=True)
    ]


def _build_weight_table(spark: SparkSession, given: Weights, key: str) -> _KeyedTable:
    schema = "category STRING, weight DOUBLE"
    if not isinstance(given, DataFrame):
        given = small_table(
            spark,
            [(category, float(weight)) for category, weight in given.items()],
            schema,
        )
    rows = given.select("category", "weight").union(
        small_table(spark, [(None, 0.0)], schema)
    )
    weights = rows.groupBy(_category_key("category").alias(key)).agg(
        F.sum("weight").alias("weight")
    )
    return _KeyedTable.of(weights, key)


def _pool_unlisted_categories(
    rows: DataFrame, weights: Mapping[str, _KeyedTable]
) -> DataFrame:
    for key, table in weights.items():
        category = when(col("weight").isNotNull(), col(key)).otherwise(_UNNAMED)
        rows = table.add_to(rows).withColumn(key, category).drop("weight")
    return rows


def _token_count(tokens: str) -> Column:
    return greatest(col(tokens), lit(0))


def allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Split ``budget`` by ``weights``, redistributing any excess over ``available`` pro rata."""
    exhausted = np.zeros(len(weights), bool)
    while True:
        remaining_budget = budget - available[exhausted].sum()
        active_weight = weights[~exhausted].sum()
        allocations = np.where(
            exhausted, available, weights * remaining_budget / (active_weight or 1)
        )
        if not (allocations > available).any():
            return allocations
        exhausted |= allocations > available


def rake(
    tokens: np.ndarray, categories: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> np.ndarray:
    """Fit per-cell sampling probabilities so each dimension's token totals match its targets."""
    products = (
        np.logical_and.reduce(
            [
                target[category_ids] > 0
                for category_ids, target in zip(categories, targets)
            ]
        )
        * 1.0
    )
    for _ in range(_MAX_SWEEPS):
        max_error = 0.0
        for category_ids, target in zip(categories, targets, strict=True):
            expected = np.bincount(
                category_ids, tokens * np.minimum(products, 1), len(target)
            )
            factors = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            products = np.minimum(products * factors[category_ids], _MAX_PRODUCT)
            max_error = max(max_error, np.abs(factors - 1).max())
        if max_error < _TOLERANCE:
            break
    return np.minimum(products, 1)


def _fit_in_memory(
    cells: _KeyedTable, weights: Mapping[str, _KeyedTable], budget: float
) -> DataFrame:
    arrow_cells = cells.rows.toArrow().sort_by([(key, "ascending") for key in weights])
    (token_counts,) = to_numpy_columns(arrow_cells, "size")
    categories, targets = [], []
    for key, table in weights.items():
        arrow_weights = table.rows.toArrow().sort_by(key)
        category_ids = pc.index_in(arrow_cells[key], arrow_weights[key]).to_numpy()
        categories.append(category_ids)
        available = np.bincount(category_ids, token_counts, table.size)
        targets.append(
            allocate_budget(
                *to_numpy_columns(arrow_weights, "weight"), available, budget
            )
        )
    probabilities = pa.array(rake(token_counts, categories, targets))
    return cells.rows.sparkSession.createDataFrame(
        arrow_cells.append_column("probability", probabilities)
    )


def _allocate_category_budgets(
    cells: DataFrame, weights: DataFrame, key: str, budget: float
) -> DataFrame:
    """Compute each category's ``goal``; the distributed equivalent of ``allocate_budget``."""
    totals = cells.groupBy(key).agg(F.sum("size").alias("available"))
    marginals = materialize(weights.join(totals, key, "left").fillna(0.0, "available"))
    return _with_token_allocations(marginals, budget).select(key, "goal")


def _with_token_allocations(marginals: DataFrame, budget: float) -> DataFrame:
    weight = col("weight")
    available = col("available")
    scale = 0.0
    while True:
        exhausted = weight * scale > available
        exhausted_tokens, active_weight = marginals.agg(
            F.sum(when(exhausted, available)), F.sum(when(~exhausted, weight))
        ).first()
        next_scale = (
            (budget - (exhausted_tokens or 0)) / active_weight
            if active_weight
            else scale
        )
        if next_scale <= scale:
            return marginals.withColumn("goal", least(weight * scale, available))
        scale = next_scale


def _fit_distributed(
    cells: _KeyedTable, weights: Mapping[str, _KeyedTable], budget: float
) -> DataFrame:
    """Run the ``rake`` algorithm on the executors, collecting only scalars to the driver."""
    target_tables = {
        key: _KeyedTable.of(
            _allocate_category_budgets(cells.rows, table.rows, key, budget), key
        )
        for key, table in weights.items()
    }
    product = col("product")
    target = col("goal")
    expected = col("reached")
    probability = least(product, lit(1.0))
    factor = when(expected > 0, target / expected).otherwise(1.0).alias("factor")
    scaled_product = least(product * col("factor"), lit(_MAX_PRODUCT))

    rows = cells.rows.withColumns({"lot": lot(*weights), "product": lit(1.0)})
    for table in target_tables.values():
        initial_product = when(target > 0, product).otherwise(0.0)
        rows = table.add_to(rows).withColumn("product", initial_product).drop("goal")
    for _ in range(_MAX_SWEEPS):
        rows, max_error = materialize(rows), 0.0
        for key, table in target_tables.items():
            totals = rows.groupBy(key).agg(
                F.sum(col("size") * probability).alias("reached")
            )
            factors = materialize(
                table.rows.join(totals, key, "left").select(key, factor)
            )
            rows = _KeyedTable(factors, [key], table.size).add_to(rows)
            rows = rows.withColumn("product", scaled_product).drop("factor")
            (error,) = factors.agg(F.max(F.abs(col("factor") - 1))).first()
            max_error = max(max_error, error)
        if max_error < _TOLERANCE:
            break
    return materialize(rows.select(*weights, "size", probability.alias("probability")))


def _build_marginal_report(
    fitted: DataFrame, column: str, weights: _KeyedTable, tokens_per_weight: float
) -> DataFrame:
    (key,) = weights.key
    totals = fitted.groupBy(key).agg(
        F.sum("size").alias("available"),
        F.sum(col("size") * col("probability")).alias("expected"),
    )
    marginals = weights.rows.join(totals, key, "left").fillna(0.0)
    return marginals.select(
        lit(column).alias("dimension"),
        when(col(key) != _UNNAMED, substr(key, lit(len(_MARK) + 1))).alias("category"),
        "available",
        (col("weight") * tokens_per_weight).alias("target"),
        "expected",
    )


def _relative_marginal_error(report: DataFrame, budget: float) -> float:
    shortfall = F.sum(greatest(col("target") - col("expected"), lit(0.0)))
    gap = max(
        tokens for _, tokens in report.groupBy("dimension").agg(shortfall).collect()
    )
    if gap > _GAP_WARNING_THRESHOLD * budget:
        _log.warning(
            "The mixture misses its targets by %.1f%% of its tokens.",
            100 * gap / budget,
        )
    return gap / (budget or 1)


def compute_temperature_targets(
    docs: DataFrame,
    columns: Sequence[str],
    *,
    tokens: str = "n_tokens",
    exponent: float = 0.7,
    token_share: float | None = None,
) -> Targets:
    """Compute temperature-scaled targets by raising each cell's token count to ``exponent``.

    The targets are marginals of one joint table, so they never conflict, even when a source has a
    single language. With ``token_share``, each cell is capped at its available tokens, so the
    targets are feasible for a mixture of that share. Every value, including null, gets a target.
    """
    names = [f"value_{i}" for i in range(len(columns))]
    group_columns = (
        col(column).cast("string").alias(name) for column, name in zip(columns, names)
    )
    token_sum = F.sum(_token_count(tokens))
    weight = (
        when(token_sum > 0, F.pow(token_sum, exponent)).otherwise(0.0).alias("weight")
    )
    cells = materialize(
        docs.groupBy(*group_columns).agg(token_sum.alias("available"), weight)
    )
    if token_share is not None:
        budget = token_share * (cells.agg(F.sum("available")).first()[0] or 0)
        cells = _with_token_allocations(cells, budget).withColumn("weight", col("goal"))
    return {
        column: cells.groupBy(col(name).alias("category")).agg(
            F.sum("weight").alias("weight")
        )
        for column, name in zip(columns, names, strict=True)
    }


def fit_mixture(
    docs: DataFrame,
    targets: Targets,
    *,
    tokens: str = "n_tokens",
    token_share: float = TOKEN_SHARE,
) -> Mixture:
    """Fit probabilities that sample ``token_share`` of all tokens in the ``targets`` proportions.

    Categories without a weight are never sampled. Those with too few tokens are fully sampled, as
    far as the other dimensions allow. If targets conflict, the last dimension is matched best. The
    remaining shortfall is the mixture's ``gap``; a warning is logged if it exceeds 1%. Null and
    negative token counts are treated as 0, duplicate rows each count, and empty input has no cells.
    """
    if not targets:
        raise ValueError("The targets must name at least one column.")
    weights = {
        f"key_{i}": _build_weight_table(docs.sparkSession, target_weights, f"key_{i}")
        for i, target_weights in enumerate(targets.values())
    }
    weight_stats = [
        table.rows.agg(F.min("weight"), F.sum("weight")).first()
        for table in weights.values()
    ]
    if not 0 < token_share <= 1 or not all(
        0 <= minimum <= total for minimum, total in weight_stats
    ):
        raise ValueError(
            "token_share must lie in (0, 1] and no weight may be negative."
        )

    totals = docs.groupBy(*_category_keys(targets, weights)).agg(
        F.sum(_token_count(tokens)).alias("size")
    )
    pooled = _pool_unlisted_categories(
        materialize(totals).withColumn("lot", lot(*weights)), weights
    )
    token_sum = F.sum("size").cast("double").alias("size")
    cells = _KeyedTable.of(pooled.groupBy(*weights).agg(token_sum), *weights)
    budget = token_share * (cells.rows.agg(token_sum).first()[0] or 0)

    fits_in_memory = all(
        table.size <= IN_MEMORY_ROWS for table in (cells, *weights.values())
    )
    fitted = (_fit_in_memory if fits_in_memory else _fit_distributed)(
        cells, weights, budget
    )
    reports = [
        _build_marginal_report(fitted, column, table, budget / (total or 1))
        for column, table, (_, total) in zip(
            targets, weights.values(), weight_stats, strict=True
        )
    ]
    probabilities = _KeyedTable(fitted.drop("size"), cells.key, cells.size)
    report = reduce(lambda a, b: a.union(b), reports)
    return Mixture(
        targets,
        weights,
        probabilities,
        report,
        _relative_marginal_error(report, budget),
    )


def sample_mixture(
    docs: DataFrame, mixture: Mixture, *, doc_id: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``selected`` flag.

    The random draw depends only on the id and ``seed``, so it is stable across retries and
    duplicate rows, and all rows with a null id share one draw. Cells not seen during fitting have
    probability 0. Existing columns with those two names are replaced. Rows are shuffled only if the
    mixture is too large to broadcast.
    """
    rows = docs.drop("probability", "selected").select(
        struct("*").alias("row"),
        lot(lit("mixture"), lit(seed), doc_id).alias("lot"),
        *_category_keys(mixture.targets, mixture.weights),
    )
    joined = mixture.cells.add_to(_pool_unlisted_categories(rows, mixture.weights))
    probability = coalesce("probability", lit(0.0))
    selected = col("lot") < probability
    return joined.select(
        "row.*", probability.alias("probability"), selected.alias("selected")
    )
