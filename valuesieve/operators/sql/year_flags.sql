-- The yearly rows of the relation $input with the flags of the value screen.
SELECT *,
    year(period_end)::INT AS fiscal_year,
    coalesce(market_cap > 50000000, false) AS market_cap_ok,
    coalesce(pb < 2, false) AS pb_ok,
    coalesce(dividend_yield > 0, false) AS dividend_yield_ok,
    coalesce(pe < 20, false) AS pe_ok,
    coalesce(roe > 0.05, false) AS roe_ok,
    coalesce(de < 1, false) AS de_ok,
    coalesce(current_ratio > 1.5, false) AS current_ratio_ok,
    coalesce(eps_growth > 0, false) AS eps_growth_ok,
    coalesce(peg < 2, false) AS peg_ok,
    [
        market_cap_ok, pb_ok, dividend_yield_ok, pe_ok, roe_ok, de_ok, current_ratio_ok,
        eps_growth_ok, peg_ok
    ] AS flags,
    list_sum(flags::INT[])::INT AS criteria_met,
    criteria_met = 9 AS passes
FROM $input
WHERE frequency = 'yearly'
