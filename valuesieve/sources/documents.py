"""Parse company documents: nested JSON with three statements and an earnings history.

The schema is explicit and models periods as maps, since schema inference would turn every date
into a field. Callers specify the record fields they need, and the parser skips the rest.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from valuesieve.columns import FREQUENCIES, QUARTERLY, STATEMENT_TYPES, YEARLY
from valuesieve.functions.evaluation import once
from valuesieve.functions.fiscal import month_number

OK = "ok"
MISSING_DOCUMENT = "missing_document"
MALFORMED_JSON = "malformed_json"
UNREADABLE_DOCUMENT = "unreadable_document"

EARNINGS = "Earnings"
DOCUMENT_PARTS = (*STATEMENT_TYPES, EARNINGS)
ALL_FIELDS_TYPE = "MAP<STRING, STRING>"
ALL_LINE_ITEM_TYPES = dict.fromkeys(STATEMENT_TYPES, ALL_FIELDS_TYPE)

_EARNINGS_SECTIONS = {QUARTERLY: "History", YEARLY: "Annual"}
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def build_record_schema(fields: Iterable[str]) -> str:
    """Build a DDL struct type that reads only ``fields``, as raw strings."""
    return f"STRUCT<{', '.join(f'{field}: STRING' for field in fields)}>"


def _section_name(part: str, frequency: str) -> str:
    return _EARNINGS_SECTIONS[frequency] if part == EARNINGS else frequency


def _build_document_schema(
    record_types: Mapping[str, str], frequencies: Sequence[str]
) -> str:
    def build_section_ddl(part: str, frequency: str) -> str:
        is_requested = frequency in frequencies and part in record_types
        record_type = (
            record_types[part] if is_requested else build_record_schema(["date"])
        )
        return f"{_section_name(part, frequency)}: MAP<STRING, {record_type}>"

    def build_part_ddl(part: str) -> str:
        return f"{part}: STRUCT<{', '.join(build_section_ddl(part, freq) for freq in FREQUENCIES)}>"

    statements = ", ".join(map(build_part_ddl, STATEMENT_TYPES))
    earnings = build_part_ddl(EARNINGS)
    general = "General: STRUCT<FiscalYearEnd: STRING>"
    return f"STRUCT<{general}, Financials: STRUCT<{statements}>, {earnings}>"


def parse_documents(
    df: DataFrame,
    record_types: Mapping[str, str] | None = None,
    frequencies: Sequence[str] = FREQUENCIES,
    *,
    body_col: str = "body",
    output_col: str = "document",
) -> DataFrame:
    """Parse ``body_col`` into a struct column, null unless the body is exactly one JSON object.

    ``record_types`` maps a statement or the earnings to its record type at ``frequencies``. For all
    other records, only the date is read. A section or record that is not an object becomes null
    without affecting the rest of the document.
    """
    # Spark stops parsing after the first JSON value, so wrap the body in an array between two
    # sentinels. Trailing content then causes an error, adds an element or drops the last sentinel.
    # The sentinels contain the body's hash, so the body cannot forge them.
    digest = xxhash64(body_col).cast("string")
    sentinel = concat(lit('{"General":{"FiscalYearEnd":"'), digest, lit('"}}'))
    wrapped = concat(
        lit('{"sealed":['), sentinel, lit(","), body_col, lit(","), sentinel, lit("]}")
    )
    array_type = f"ARRAY<{_build_document_schema(record_types or {}, frequencies)}>"
    parsed = from_json(wrapped, f"sealed {array_type}, misfit STRING", _STRICT_JSON)
    # from_json is fast but discards a whole section if one entry does not match the schema. Reparse
    # the few bodies it flags as corrupt as variants, whose casts fail per value.
    fallback = try_variant_get(try_parse_json(wrapped), "$.sealed", array_type)
    first_digest, last_digest = (
        get("_sealed", i)["General"]["FiscalYearEnd"] for i in (0, 2)
    )
    is_intact = (
        (F.size("_sealed") == 3) & (first_digest == digest) & (last_digest == digest)
    )
    document = when(is_intact, get("_sealed", 1))
    matches_schema = col("_typed.misfit").isNull()
    return (
        df.withColumn("_typed", parsed)
        .withColumn(
            "_sealed", when(matches_schema, col("_typed.sealed")).otherwise(fallback)
        )
        .select(*df.columns, once(document).alias(output_col))
    )


def section(part: str, frequency: str, document_col: str = "document") -> Column:
    """Return the map of records for one statement, or the earnings, at the given frequency."""
    parent = document_col if part == EARNINGS else f"{document_col}.Financials"
    return col(f"{parent}.{part}.{_section_name(part, frequency)}")


def fiscal_year_end_month_name() -> Column:
    """Return the document's raw fiscal year-end month name."""
    return col("document.General.FiscalYearEnd")


def record_count(parts: Iterable[str]) -> Column:
    """Count the non-null records in the given parts across both frequencies."""
    sizes = (
        array_size(array_compact(map_values(section(part, frequency))))
        for part in parts
        for frequency in FREQUENCIES
    )
    return reduce(operator.add, (coalesce(size, lit(0)) for size in sizes)).cast(
        "bigint"
    )


def reported_fields() -> Column:
    """Map each statement of a parsed document to the distinct field names in its reports."""

    def get_field_names(statement: str, frequency: str) -> Column:
        reports = array_compact(map_values(section(statement, frequency)))
        return coalesce(flatten(transform(reports, lambda x: map_keys(x))), array())

    names = (
        array_union(get_field_names(stmt, QUARTERLY), get_field_names(stmt, YEARLY))
        for stmt in STATEMENT_TYPES
    )
    return map_from_arrays(lit(list(STATEMENT_TYPES)), array(*names))


def unreadable_reason() -> Column:
    """Return the reason a body could not be parsed, or null if parsing succeeded."""
    is_empty = coalesce(col("body") == "", lit(True))
    return when(is_empty, MISSING_DOCUMENT).when(
        col("document").isNull(), MALFORMED_JSON
    )


@cache
def verdict() -> Column:
    """Return ``ok`` if the document is usable for fundamentals, else the first rejection reason."""
    has_records = (
        exists(map_values(section(part, frequency)), lambda record: record.isNotNull())
        for part in DOCUMENT_PARTS
        for frequency in FREQUENCIES
    )
    return coalesce(
        unreadable_reason(),
        when(~reduce(operator.and_, has_records).eqNullSafe(True), "missing_section")
        .when(
            month_number(fiscal_year_end_month_name()).isNull(), "bad_fiscal_year_end"
        )
        .otherwise(OK),
    )


def inspect_documents(documents_df: DataFrame) -> DataFrame:
    """Replace each ``body`` with its validation result, year-end month and record counts."""
    return parse_documents(documents_df).select(
        *documents_df.drop("body").columns,
        verdict().alias("verdict"),
        month_number(fiscal_year_end_month_name()).alias("year_end_month"),
        record_count(STATEMENT_TYPES).alias("report_count"),
        record_count([EARNINGS]).alias("earnings_count"),
    )
