"""Financial ratios for reporting periods, whether stored or derived from documents.

Reported signs are preserved and values are not rounded. Results are never NaN or infinite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from valuesieve.functions.conversion import finite_or_null, is_finite

SHARES = "common_stock_shares_outstanding"
EQUITY = "total_stockholder_equity"


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 for a zero denominator, even when the numerator is null."""
    denominator = _column(denominator)
    quotient = try_divide(numerator, denominator)
    return when(denominator == 0, 0.0).when(is_finite(quotient), quotient)


def growth(new: Column | str, base: Column | str) -> Column:
    """Return fractional growth over ``base``; null if it is 0. A negative base flips the sign."""
    return finite_or_null(try_divide(new, base) - 1)


def growth_or_zero(new: Column | str, base: Column | str) -> Column:
    """Return ``growth``, or 0 for a zero base, consistent with ``ratio``."""
    return when(_column(base) == 0, 0.0).otherwise(growth(new, base))


def peg(pe: Column | str, eps_growth: Column | str) -> Column:
    """Return price/earnings per percentage point of growth; ``eps_growth`` is a fraction."""
    return ratio(pe, _column(eps_growth) * 100)


def valuation_ratios() -> dict[str, Column]:
    """Return expressions for market cap and the ratios in the fundamentals table.

    ``pe`` is not annualised on quarterly rows. ``dividend_yield`` divides total dividends paid by
    the share price, so only its sign is comparable between companies.
    """
    debt = col("long_term_debt_total") + col("short_long_term_debt_total")
    book_per_share = ratio(EQUITY, SHARES)
    return {
        "market_cap": finite_or_null(col("price") * col(SHARES)),
        "roe": ratio("net_income", "common_stock_total_equity"),
        "pe": ratio("price", "eps"),
        "dividends": ratio("dividends_paid", SHARES),
        "dividend_yield": ratio("dividends_paid", "price"),
        "de": ratio(debt, EQUITY),
        "current_ratio": ratio("total_current_assets", "total_current_liabilities"),
        "bvps": book_per_share,
        "pb": ratio("price", book_per_share),
    }


def textbook_ratios() -> dict[str, Column]:
    """Build return on equity, debt/equity and dividend yield from their textbook definitions."""
    debt = col("long_term_debt") + col("current_long_term_debt")
    return {
        "roe_total_equity": ratio("net_income", EQUITY),
        "de_long_term": ratio(debt, EQUITY),
        "yield_per_share": ratio(ratio("dividends_paid", SHARES), "price"),
    }


def book_values() -> dict[str, Column]:
    """Return three book value measures and the discrepancy between net assets and equity."""
    net_assets = col("total_assets") - col("total_liab")
    return {
        "book_value": finite_or_null(net_assets),
        "tangible_book_value": finite_or_null(net_assets - col("intangible_assets")),
        "common_book_value": finite_or_null(
            col(EQUITY) - col("preferred_stock_total_equity")
        ),
        "balance_gap": finite_or_null(net_assets - col(EQUITY)),
    }
