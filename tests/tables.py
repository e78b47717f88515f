"""Small test tables. All rows are synthetic, and many are deliberately corrupted."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickmark.sources import schemas

NAN, INFINITY = float("nan"), float("inf")
NEW_YEAR = datetime(2025, 1, 1)

SCHEMAS = {
    "general_ledger": to_arrow_schema(schemas.LEDGER_SCHEMA),
    "trial_balance": to_arrow_schema(schemas.BALANCE_SCHEMA),
    "base_ledger": to_arrow_schema(schemas.LEDGER_SCHEMA),
    "base_balance": to_arrow_schema(schemas.BALANCE_SCHEMA),
    "ledger_feed": to_arrow_schema(schemas.FEED_SCHEMA, timestamp_utc=False),
    "journal_reviews": to_arrow_schema(schemas.REVIEWS_SCHEMA),
    "chart_of_accounts": to_arrow_schema(schemas.CHART_SCHEMA),
    "business_units": to_arrow_schema(schemas.UNITS_SCHEMA),
    "legacy_ledger": pa.schema(
        {
            schemas.UNIT: pa.string(),
            schemas.YEAR: pa.int32(),
            schemas.DOCUMENT: pa.string(),
            schemas.LINE: pa.int32(),
            schemas.DATE: pa.date32(),
            schemas.ACCOUNT: pa.string(),
            schemas.AMOUNT: pa.decimal128(18, 2),
            "gl_line_text": pa.string(),
        }
    ),
}


class Line(NamedTuple):
    unit: str | None = "U1"
    document: str | None = "1"
    year: str | None = "2023"
    number: str | None = "1"
    date: str | None = "2023-03-01"
    account: str | None = "100"
    amount: float | None = 0.0
    journal: str | None = "J"


class Balance(NamedTuple):
    unit: str | None = "U1"
    year: str | None = "2023"
    account: str | None = "100"
    opening: float | None = 0.0
    ending: float | None = 0.0


def journal(
    journal_id: str | None, *amounts: float | None, **overrides: str | None
) -> list[Line]:
    """Build a journal with one numbered line per amount."""
    return [
        Line(**{"number": str(number), **overrides}, amount=amount, journal=journal_id)
        for number, amount in enumerate(amounts, 1)
    ]


def make_change(
    change_id: int, operation: str | None, line: Line, made: float = 0, delay: float = 0
) -> tuple:
    """Build a CDC row with an event time `made` hours after NEW_YEAR, received `delay` hours later."""
    changed_at = NEW_YEAR + timedelta(hours=made)
    return change_id, changed_at, changed_at + timedelta(hours=delay), operation, *line


def create_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, table_name: str, rows: Sequence[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def ledger(spark: SparkSession, lines: Sequence[Line]) -> DataFrame:
    return create_df(spark, "general_ledger", lines)


def balance(spark: SparkSession, rows: Sequence[Balance]) -> DataFrame:
    return create_df(spark, "trial_balance", rows)


def write(path: Path, table_name: str, rows: Sequence[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(directory: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write each table as a directory of three Parquet files so that multiple tasks read it."""
    for table_name, rows in tables.items():
        for part in range(3):
            write(
                directory / f"{table_name}.parquet" / f"{part}.parquet",
                table_name,
                rows[part::3],
            )
    return str(directory)


def read_rows_per_file(directory: Path | str) -> list[list[tuple]]:
    """Return the rows of each non-empty Parquet file in a directory, ordered by file name."""
    tables = [
        pq.ParquetFile(path).read()
        for path in sorted(Path(directory).glob("*.parquet"))
    ]
    return [
        [tuple(row.values()) for row in table.to_pylist()]
        for table in tables
        if len(table)
    ]


def nulls_first_key(*values: object) -> tuple:
    """Return a sort key matching Spark's ascending order (nulls first)."""
    return tuple((value is not None, value) for value in values)


UNITS = ["U1", "U2", "U3", "U4"]
ACCOUNTS = [str(number) for number in range(100, 130)]
YEARS = ["2022", "2023", "2024"]
TYPICAL_AMOUNTS = [1.0, 2.5, 0.1, 0.2, 0.3, 19.99, 999.99, 1000.0, 33333.33, 250000.0]
DIRTY_VALUES = {
    "unit": [None, "", " ", "u1", " U2", "U3 ", "Ü1", "U9"],
    "document": [None, "", "007", "12\n", "１２", "9" * 18, "9" * 19, "x" * 500],
    "year": [None, "", "FY23", "2023 ", "0001", "2021"],
    "number": [None, "", "001", "1", "ADJ", "-3"],
    "date": [
        None,
        "",
        "2023-02-30",
        "2024-02-29",
        "2023-3-1",
        "2023-03-1 ",
        "2021-12-31",
        "0000",
    ],
    "account": [None, "", " 100", "999", "H", "é", "\U0001f600", "￿"],
    "amount": [
        None,
        0.0,
        NAN,
        INFINITY,
        -INFINITY,
        0.005,
        -0.005,
        0.004999,
        0.005001,
        0.01,
    ]
    + [0.00001, 0.000011, 0.0000005, -0.0000015, 1e-13, 123456789012.5],
    "journal": [None, "", "shared", "\U0001f600", "￿"],
}


def generate_dirty_tables(seed: int) -> dict[str, list]:
    """Generate tables with many dirty values of each kind, skewed so one journal has a third of the lines."""
    rng = random.Random(seed)
    lines = _generate_dirty_lines(rng)
    balances = _generate_dirty_balances(rng, lines)
    nested_accounts = [(str(n), str(n - 1), "deep", "asset") for n in range(101, 120)]
    return {
        "general_ledger": lines,
        "trial_balance": balances,
        "base_ledger": lines[:200],
        "base_balance": balances[:80],
        "ledger_feed": _generate_dirty_changes(rng, lines),
        "legacy_ledger": [_generate_legacy_row(rng) for _ in range(120)],
        "journal_reviews": [
            (
                n,
                line.journal,
                date(rng.choice([2024, 2025]), 1, 1),
                rng.choice([0, 0, 1, None]),
            )
            for n, line in enumerate(rng.sample(lines, 150))
        ],
        "chart_of_accounts": [
            ("H", None, "top", None),
            ("100", "H", "cash", "asset"),
            *nested_accounts,
        ]
        + [("120", "121", "loop", "liability"), ("121", "120", "loop", "Asset")]
        + [("122", "121", "tail", "expense"), ("123", "123", "self", "liability")]
        + [("124", "unlisted", "orphan", "revenue")],
        "business_units": [("U1", None, "a"), ("U2", "U3", "b"), ("U3", "U2", "c")]
        + [("U4", "U3", "d"), ("U5", "unlisted", "e"), ("", "U5", "f")],
    }


def _corrupt_row(
    rng: random.Random, row: Line | Balance, probability: float
) -> Line | Balance:
    """Return a copy of the row, replacing each field with a dirty value with the given probability."""
    candidates = {
        field: DIRTY_VALUES.get(field, DIRTY_VALUES["amount"]) for field in row._fields
    }
    return row._replace(
        **{
            field: rng.choice(candidates[field])
            for field in candidates
            if rng.random() < probability
        }
    )


def _generate_dirty_lines(rng: random.Random) -> list[Line]:
    lines, journals = [], []
    for document in rng.sample(range(1, 400), 250):
        if journals and rng.random() < 0.4:
            unit, source_postings = rng.choice(journals)
            sign = rng.choice([1, 1, -1])
            postings = [(account, sign * amount) for account, amount in source_postings]
            if rng.random() < 0.4:
                postings[0] = rng.choice(ACCOUNTS), rng.choice([1, -1]) * postings[0][1]
        else:
            amounts = rng.choices(TYPICAL_AMOUNTS, k=rng.randint(1, 9))
            amounts.append(
                round(rng.choice([0, 0, 0, 0, 1, -1, 0.005, 0.003]) - sum(amounts), 3)
            )
            unit = rng.choice(UNITS)
            postings = [(rng.choice(ACCOUNTS), x) for x in amounts]
        journals.append((unit, postings))
        year = rng.choice(YEARS)
        month = rng.randint(1, 11)
        for number, (account, amount) in enumerate(postings, 1):
            posting_date = (
                f"{year}-{month + (rng.random() < 0.05):02d}-{rng.randint(1, 28):02d}"
            )
            journal_id = f"{unit}-{document}-{year}"
            line = Line(
                unit,
                str(document),
                year,
                str(number),
                posting_date,
                account,
                amount,
                journal_id,
            )
            lines += [_corrupt_row(rng, line, 0.025)] * (1 + (rng.random() < 0.02))
    for number in range(len(lines) // 2):
        amount = rng.choice([1, -1]) * rng.choice(TYPICAL_AMOUNTS)
        account = rng.choice(ACCOUNTS[:8])
        lines.append(
            Line(
                number=str(number % 400), account=account, amount=amount, journal="till"
            )
        )
    for index, amount in enumerate(DIRTY_VALUES["amount"]):
        lines += journal(
            f"odd-{index}", 1.0, amount, -1.0, account=ACCOUNTS[index], unit="U4"
        )
    rng.shuffle(lines)
    return lines


def _generate_dirty_balances(rng: random.Random, lines: list[Line]) -> list[Balance]:
    rows = []
    for key in [
        (unit, year, account)
        for unit in UNITS
        for year in YEARS
        for account in ACCOUNTS
    ]:
        amounts = [
            line.amount or 0
            for line in lines
            if (line.unit, line.year, line.account) == key
        ]
        opening = rng.choice([0.0, 0.0, 10.1])
        ending = round(opening + sum(x for x in amounts if abs(x) < INFINITY), 6)
        row = Balance(
            *key, opening, round(ending + rng.choice([0] * 12 + [2.5, -2.5, 0.005]), 6)
        )
        rows += [_corrupt_row(rng, row, 0.04)] * rng.choice([0, 2] + [1] * 25)
    rng.shuffle(rows)
    return rows


def _generate_dirty_changes(rng: random.Random, lines: list[Line]) -> list[tuple]:
    target_lines = rng.sample(lines, 120)
    target_lines += [
        line for n in range(30) for line in journal(f"new-{n}", 7.5, -7.5, unit="U2")
    ]
    rows = []
    for change_id in rng.sample(range(1000), 400):
        line = _corrupt_row(rng, rng.choice(target_lines), 0.06)
        operation = rng.choice(["I"] * 8 + ["U", "U", "D", "D", "i", "X", None])
        offset_hours = rng.choice([0, 0.5, 1, 1.001, 23.999, 30])
        delay_hours = rng.choice([0, 0, 0, 24, 24.001])
        rows += [
            make_change(change_id, operation, line, offset_hours, delay_hours)
        ] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _generate_legacy_row(rng: random.Random) -> tuple:
    column_choices = [
        ["U1", "u1 ", None],
        [2021, 2021, 7, None],
        ["1", "2", "3", "4", None],
        [1, 2, 10, None],
        [date(2021, 5, 1), date(1900, 1, 2), None],
        ["100", None],
        [Decimal(text) for text in ("0", "0.10", "-0.10", "9999999999999999.99")]
        + [None],
        ['said "no"\nand left', None],
    ]
    return tuple(rng.choice(choices) for choices in column_choices)
