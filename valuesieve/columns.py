"""Column names and constants shared by readers, operators and jobs."""

QUARTERLY = "quarterly"
YEARLY = "yearly"
FREQUENCIES = (QUARTERLY, YEARLY)

BALANCE_SHEET = "Balance_Sheet"
CASH_FLOW = "Cash_Flow"
INCOME_STATEMENT = "Income_Statement"
STATEMENT_TYPES = (BALANCE_SHEET, CASH_FLOW, INCOME_STATEMENT)

# Report metadata fields, which are not line items.
REPORT_FIELDS = ("date", "filing_date", "currency_symbol")

# Mappings from fundamentals table columns to source document field names.
CASH_FLOW_AMOUNTS = {
    "net_income": "netIncome",
    "dividends_paid": "dividendsPaid",
}
BALANCE_SHEET_AMOUNTS = {
    "common_stock_shares_outstanding": "commonStockSharesOutstanding",
    "total_stockholder_equity": "totalStockholderEquity",
    "common_stock_total_equity": "commonStockTotalEquity",
    "preferred_stock_total_equity": "preferredStockTotalEquity",
    "total_current_assets": "totalCurrentAssets",
    "total_current_liabilities": "totalCurrentLiabilities",
    "long_term_debt_total": "longTermDebtTotal",
    "short_long_term_debt_total": "shortLongTermDebtTotal",
    "long_term_debt": "longTermDebt",
    "current_long_term_debt": "currentLongTermDebt",
    "total_assets": "totalAssets",
    "total_liab": "totalLiab",
    "intangible_assets": "intangibleAssets",
}
EARNINGS_FIGURES = {
    "eps": "epsActual",
    "eps_estimate": "epsEstimate",
    "eps_difference": "epsDifference",
    "surprise_percent": "surprisePercent",
}

PERIOD_KEY = ("symbol", "frequency", "period_end")
PERIOD_LABELS = ("filing_date", "currency_symbol", "fiscal_quarter")
DAY_KEY = ("symbol", "price_date")
AMOUNTS = (*CASH_FLOW_AMOUNTS, *BALANCE_SHEET_AMOUNTS)
VALUATION_RATIOS = (
    "market_cap",
    "roe",
    "pe",
    "dividends",
    "dividend_yield",
    "de",
    "current_ratio",
    "bvps",
    "pb",
)
DERIVED_METRICS = (*VALUATION_RATIOS, "eps_growth", "peg")

STORED_FIGURES = ("filing_date", "price", "eps", *AMOUNTS)
JOINED_COLUMNS = (*PERIOD_KEY, *PERIOD_LABELS, *AMOUNTS, *EARNINGS_FIGURES)
FUNDAMENTALS_COLUMNS = (*JOINED_COLUMNS, "price", *DERIVED_METRICS)
HEADLINE_COLUMNS = (*PERIOD_KEY, *PERIOD_LABELS, "eps", "price", *DERIVED_METRICS)
