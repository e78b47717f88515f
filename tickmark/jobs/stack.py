"""Jobs that replicate (stack) one year's data into a dataset of any size and audit the result."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark import session
from tickmark.functions import money
from tickmark.jobs import audit
from tickmark.operators import completeness, stacking, unbalanced
from tickmark.operators.ordering import sort_rows
from tickmark.operators.stacking import COPIES_PER_CHUNK
from tickmark.sources import folders, readers, schemas, scratch
from tickmark.sources.schemas import (
    AMOUNT,
    ENDING,
    JOURNAL,
    TB_ACCOUNT,
    TB_UNIT,
    TB_YEAR,
    YEAR,
)
from tickmark.sources.writers import write_dataset

LEDGER_FILE = "gl.parquet"
BALANCE_FILE = "tb.parquet"


class StackedTableReaders(NamedTuple):
    """DataFrames backed by the written ledger and trial balance."""

    ledger: DataFrame
    balance: DataFrame

    def summary(self) -> DataFrame:
        """Return the row count, distinct key count and absolute total per dataset and year.

        The figures are identical across years.
        """

        def summarize(
            name: str, df: DataFrame, year_col: str, key: Column, amount_col: str
        ) -> DataFrame:
            return df.groupBy(
                F.lit(name).alias("dataset"), F.col(year_col).alias("fiscal_year")
            ).agg(
                F.count("*").alias("row_count"),
                F.count_distinct(key).alias("key_count"),
                money.finite_sum(f"abs({amount_col})").alias("absolute_total"),
            )

        return summarize("gl", self.ledger, YEAR, F.col(JOURNAL), AMOUNT).unionByName(
            summarize(
                "tb", self.balance, TB_YEAR, F.struct(TB_UNIT, TB_ACCOUNT), ENDING
            )
        )


@session.tuned
def run(
    spark: SparkSession,
    gl: str,
    tb: str,
    output: str,
    number: int,
    chunks: int = COPIES_PER_CHUNK,
) -> StackedTableReaders:
    """Write `number` copies of both tables under `output`. No file spans multiple chunks."""
    ledger = readers.read_ledger(spark, gl)
    balance = readers.read_balance(spark, tb)
    ledger_path = folders.target(spark, output, LEDGER_FILE, [gl, tb])
    balance_path = folders.target(spark, output, BALANCE_FILE, [gl, tb])
    balance = write_dataset(
        stacking.stack_balance(balance, number, chunks), balance_path
    )
    ledger = write_dataset(stacking.stack_ledger(ledger, number, chunks), ledger_path)
    return StackedTableReaders(ledger, balance)


def run_with_audit(
    spark: SparkSession,
    gl: str,
    tb: str,
    output: str,
    number: int,
    chunks: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Stack both tables, write the standard audit reports, and count the findings per year."""
    lines_path = folders.target(spark, output, audit.UNBALANCED, [gl, tb])
    accounts_path = folders.target(spark, output, audit.COMPLETENESS, [gl, tb])
    run(spark, gl, tb, output, number, chunks)
    ledger, balance = (
        readers.read_with_schema(
            spark, folders.join_path(output, name, "*.parquet"), schema
        )
        for name, schema in [
            (LEDGER_FILE, schemas.LEDGER_SCHEMA),
            (BALANCE_FILE, schemas.BALANCE_SCHEMA),
        ]
    )

    def write_accounts() -> DataFrame:
        # The report omits the keys of ledger-only accounts, so count years from the raw totals.
        how = completeness.FULL
        account_totals = scratch.checkpoint(
            completeness.join_account_totals(ledger, balance, how)
        )
        report = sort_rows(
            completeness.format_report(account_totals, how), completeness.REPORT_ORDER
        )
        write_dataset(report, accounts_path)
        return account_totals

    write_lines = partial(audit.write_unbalanced, ledger, lines_path, unbalanced.CENTS)
    stacked_paths = [
        folders.join_path(output, name) for name in (LEDGER_FILE, BALANCE_FILE)
    ]
    with session.defaults(
        spark, session.DEFAULTS | session.derive_shuffle_config(spark, stacked_paths)
    ):
        lines, accounts = session.run_concurrently(spark, write_lines, write_accounts)
    return (
        lines.select(F.substring_index(JOURNAL, "-", -1).alias("fiscal_year"), JOURNAL)
        .unionByName(
            accounts.select("fiscal_year", "difference"), allowMissingColumns=True
        )
        .groupBy("fiscal_year")
        .agg(
            F.count(JOURNAL).alias("unbalanced_lines"),
            F.count("difference").alias("account_rows"),
            F.count_if(money.is_off("difference")).alias("failing_accounts"),
        )
    )
