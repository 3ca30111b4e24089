"""Tests for parsing, joining and reshaping documents. Malformed bodies are synthetic."""

import json

import pytest

from tests.compare import by, collect_sorted_tuples
from tests.markets import call, day, document, landed
from valuesieve.plans import audits, landing, statements

PERIOD_END = "2020-12-31"
STATEMENTS = ("Balance_Sheet", "Cash_Flow", "Income_Statement")


def get_reports(doc, statement, frequency="quarterly"):
    return doc["Financials"][statement][frequency]


def changed(field, value, *statement_types):
    doc = document()
    for statement in statement_types:
        get_reports(doc, statement)[PERIOD_END][field] = value
    return doc


@pytest.fixture
def folder(market):
    return lambda **bodies: market(
        document_files=[
            landed(f"{symbol}.json", body) for symbol, body in bodies.items()
        ]
    )


def test_rejects_body_that_is_not_a_single_json_object(spark, folder):
    valid = json.dumps(document())
    bodies = [
        valid[:-1],
        f"{valid}}}",
        f"{valid} x",
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]}}",
    ]
    bodies += [
        f"[{valid}]",
        valid.replace('"', "'"),
        valid.replace("2.0", "NaN"),
        f"{valid[:-1]},}}",
    ]
    bodies += ["null", "[]", '"text"', " ", "<html></html>"]
    scanned_df = landing.scan_documents(
        spark, folder(**{f"S{i}": body for i, body in enumerate(bodies)})
    )
    assert collect_sorted_tuples(scanned_df.drop("symbol")) == [
        ("malformed_json", None, 0, 0)
    ] * len(bodies)


def test_validation_verdicts_follow_fixed_precedence(spark, folder):
    array_section_doc = document(year_end="Smarch")
    null_report_doc = document()
    invalid_entries_doc = document()
    array_section_doc["Earnings"]["Annual"] = []
    get_reports(null_report_doc, "Cash_Flow")[PERIOD_END] = None
    get_reports(invalid_entries_doc, "Balance_Sheet").update(
        a=5, b="", c=[{}], d='{"date": "2020-09-30"}'
    )
    data_dir = folder(
        A="",
        B=array_section_doc,
        C=null_report_doc,
        D=document(year_end="may"),
        E=invalid_entries_doc,
        F=f"\n {json.dumps(document(), indent=2)}\n",
    )
    assert collect_sorted_tuples(landing.scan_documents(spark, data_dir)) == [
        ("A", "missing_document", None, 0, 0),
        ("B", "missing_section", None, 6, 1),
        ("C", "missing_section", 12, 5, 2),
        ("D", "bad_fiscal_year_end", None, 6, 2),
        ("E", "ok", 12, 6, 2),
        ("F", "ok", 12, 6, 2),
    ]


def test_statement_join_uses_null_safe_equality_on_raw_strings(spark, folder):
    data_dir = folder(
        ALL_NULL=changed("filing_date", None, *STATEMENTS),
        ONE_NULL=changed("filing_date", None, "Cash_Flow"),
        CURRENCY=changed("currency_symbol", "usd", "Income_Statement"),
        DIGITS=changed("netIncome", "10000000", "Income_Statement"),
    )
    quarters_df = statements.join_statements(spark, data_dir).filter(
        "frequency = 'quarterly'"
    )
    assert collect_sorted_tuples(
        quarters_df, "symbol", "filing_date", "fiscal_quarter"
    ) == [("ALL_NULL", None, "Q4")]
    assert collect_sorted_tuples(
        audits.audit_dropped_periods(spark, data_dir), "symbol", "reason"
    ) == [
        ("CURRENCY", "currency_differs"),
        ("DIGITS", "net_income_differs"),
        ("ONE_NULL", "filing_date_differs"),
    ]


def test_deduplicates_reports_by_date_keeping_greatest_key(spark, folder):
    doc = document()
    balance_sheets = get_reports(doc, "Balance_Sheet")
    balance_sheets["9"] = balance_sheets[PERIOD_END] | {
        "totalAssets": 9,
        "totalLiab": "N/A",
    }
    balance_sheets["1"] = balance_sheets[PERIOD_END] | {"totalAssets": 1}
    quarters_df = statements.join_statements(spark, folder(A=doc)).filter(
        "frequency = 'quarterly'"
    )
    assert collect_sorted_tuples(
        quarters_df, "total_assets", "total_liab", "net_income"
    ) == [(9.0, None, 10e6)]


def test_matrix_follows_fiscal_calendar_and_keeps_items_added_later(spark, folder):
    quarters = ["2020-12-31", "2021-03-27", "2021-04-30", "2021-09-30", "2021-12-31"]
    doc = document(quarters, ["2021-09-30", "2021-06-30"], "September")
    get_reports(doc, "Income_Statement")["2021-09-30"]["lateItem"] = " 5 "
    get_reports(doc, "Income_Statement", "yearly")["2021-06-30"][
        "netIncome"
    ] = "earlier"
    data_dir = folder(A=doc)

    income_filter = "statement_type = 'Income_Statement'"
    matrix_df = statements.build_line_item_matrix(
        spark, data_dir, last_year=2021
    ).filter(income_filter)
    assert collect_sorted_tuples(matrix_df.drop("symbol", "statement_type")) == [
        (2021, "lateItem", None, None, None, " 5 ", None),
        (2021, "netIncome", "10000000.00", None, None, "10000000.00", "earlier"),
    ]
    excluded_df = audits.audit_off_calendar_reports(
        spark, data_dir, last_year=2021
    ).filter(income_filter)
    assert collect_sorted_tuples(excluded_df, "report_key", "reason") == [
        ("2021-03-27", "not_month_end"),
        ("2021-04-30", "off_cycle"),
        ("2021-09-30", "other_date_in_year"),
        ("2021-12-31", "outside_years"),
    ]


def test_fiscal_calendar_has_no_quarters_when_start_is_after_last_year(spark, folder):
    calendar_df = statements.fiscal_calendar(
        spark, folder(A=document()), last_year=2018
    )
    assert collect_sorted_tuples(calendar_df) == [
        ("A", 2020, "Yearly", day(PERIOD_END))
    ]


def test_line_items_in_multiple_statements_get_suffixes(spark, folder):
    doc = changed("inventory", "1", "Balance_Sheet", "Cash_Flow")
    get_reports(doc, "Cash_Flow")[PERIOD_END]["Inventory"] = ""
    catalog_df = statements.line_item_catalog(spark, folder(A=doc))
    items = by("column_name", catalog_df.filter("line_item <> 'netIncome'"))
    assert {"inventory_bs", "inventory_cf", "Inventory"} <= items.keys()
    assert (items["Inventory"]["number_count"], items["Inventory"]["bad_count"]) == (
        0,
        1,
    )


def test_restatements_compare_numeric_values_with_latest_valid_download(spark, market):
    restated_doc = document([PERIOD_END, "2021-03-31"])
    get_reports(restated_doc, "Balance_Sheet")[PERIOD_END].update(
        totalAssets=140000000, totalLiab="N/A", new="2"
    )
    data_dir = market(
        document_files=[landed("A.json", document())],
        document_responses=[
            call(1, "A", changed("totalAssets", "1", "Balance_Sheet")),
            call(2, "A", restated_doc),
            call(3, "A", "<html>", seconds=9),
        ],
    )
    restatements_df = audits.detect_restatements(spark, data_dir)
    assert collect_sorted_tuples(
        restatements_df, "line_item", "fetch_id", "old_amount", "new_amount"
    ) == [
        ("new", 2, None, 2.0),
        ("totalLiab", 2, 60e6, None),
    ]
