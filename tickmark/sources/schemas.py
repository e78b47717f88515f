"""Column names, table schemas and schema validation."""

from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# General ledger columns, one row per journal line. Debits are positive, credits negative.
UNIT = "gl_business_unit_code"
DOCUMENT = "gl_doc_number"
YEAR = "gl_fiscal_year"
LINE = "gl_line_number"
DATE = "gl_effective_date"
ACCOUNT = "gl_account_number"
AMOUNT = "gl_local_amount"
JOURNAL = "gl_journal_id"

# Trial balance columns. Rows for the same account are summed.
TB_UNIT = "tb_business_unit_code"
TB_YEAR = "tb_fiscal_year"
TB_ACCOUNT = "tb_account_number"
OPENING = "tb_amount_opening_balance"
ENDING = "tb_amount_ending_balance"

# Account key columns in the ledger, the trial balance and reports.
LEDGER_KEY = [UNIT, YEAR, ACCOUNT]
BALANCE_KEY = [TB_UNIT, TB_YEAR, TB_ACCOUNT]
UNIT_YEAR = ["business_unit_code", "fiscal_year"]
ACCOUNT_KEY = [*UNIT_YEAR, "account_number"]

# Key of the ledger line that a change record applies to.
LINE_KEY = [JOURNAL, LINE]

LEDGER_SCHEMA = StructType(
    [
        StructField(UNIT, StringType()),
        StructField(DOCUMENT, StringType()),
        StructField(YEAR, StringType()),
        StructField(LINE, StringType()),
        StructField(DATE, StringType()),
        StructField(ACCOUNT, StringType()),
        StructField(AMOUNT, DoubleType()),
        StructField(JOURNAL, StringType()),
    ]
)

BALANCE_SCHEMA = StructType(
    [
        StructField(TB_UNIT, StringType()),
        StructField(TB_YEAR, StringType()),
        StructField(TB_ACCOUNT, StringType()),
        StructField(OPENING, DoubleType()),
        StructField(ENDING, DoubleType()),
    ]
)

# The feed stores UTC timestamps without a time zone. Reading them as instants keeps every result
# independent of the session time zone.
FEED_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("change_type", StringType()),
        *LEDGER_SCHEMA.fields,
    ]
)

REVIEWS_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField(JOURNAL, StringType()),
        StructField("reviewed_on", DateType()),
        StructField("is_irregular", IntegerType()),
    ]
)

CHART_SCHEMA = StructType(
    [
        StructField("account_number", StringType()),
        StructField("parent_account_number", StringType()),
        StructField("account_name", StringType()),
        StructField("account_type", StringType()),
    ]
)

UNITS_SCHEMA = StructType(
    [
        StructField("business_unit_code", StringType()),
        StructField("parent_unit_code", StringType()),
        StructField("unit_name", StringType()),
    ]
)


class SchemaMismatch(ValueError):
    """Raised when a table's column names, types or order differ from the expected schema."""


class ColumnCheck(NamedTuple):
    """Expected and actual column at one position. A missing column has None as name and type."""

    position: int
    expected_name: str | None
    expected_type: str | None
    found_name: str | None
    found_type: str | None

    @property
    def ok(self) -> bool:
        return (self.expected_name, self.expected_type) == (
            self.found_name,
            self.found_type,
        )

    def __str__(self) -> str:
        expected = (
            f"{self.expected_name} {self.expected_type}"
            if self.expected_name
            else "nothing"
        )
        found = f"{self.found_name} {self.found_type}" if self.found_name else "nothing"
        return f"column {self.position}: expected {expected}, found {found}"


def compare_schemas(actual: StructType, expected: StructType) -> list[ColumnCheck]:
    """Compare two schemas by position, ignoring nullability and column name case."""
    pairs = zip_longest(
        _normalize_fields(expected), _normalize_fields(actual), fillvalue=(None, None)
    )
    return [
        ColumnCheck(position, *expected_col, *actual_col)
        for position, (expected_col, actual_col) in enumerate(pairs, 1)
    ]


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise `SchemaMismatch` listing every mismatched column if the schemas differ."""
    mismatches = [
        str(check) for check in compare_schemas(actual, expected) if not check.ok
    ]
    if mismatches:
        raise SchemaMismatch(
            f"{source} does not have the expected schema: " + "; ".join(mismatches)
        )


def _normalize_fields(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name.lower(), field.dataType.simpleString()) for field in schema]
