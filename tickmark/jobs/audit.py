"""Audit job that writes the unbalanced-journal and completeness reports as Parquet."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmark import session
from tickmark.functions import money
from tickmark.operators import completeness, unbalanced
from tickmark.operators.ordering import shuffle_and_sort
from tickmark.sources import folders, readers, schemas, scratch
from tickmark.sources.writers import write_dataset

UNBALANCED = "unbalanced.parquet"
COMPLETENESS = "completeness.parquet"


@dataclass(frozen=True)
class AuditConfig:
    """Report definitions and execution options for an audit.

    `strict` validates the input schemas and requires the output directory to contain only reports.
    """

    rule: unbalanced.BalanceRule
    reconciliation: completeness.Reconciliation
    strict: bool = False
    concurrent: bool = False

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        if self.strict:
            return readers.read_validated(spark, path, schema)
        return readers.read_with_inferred_schema(spark, path)


STANDARD = AuditConfig(unbalanced.CENTS, completeness.FULL)
VALIDATED = AuditConfig(unbalanced.EPSILON, completeness.BALANCE_ACCOUNTS, strict=True)
CONCURRENT = AuditConfig(unbalanced.HALF_EVEN, completeness.UNFILLED, concurrent=True)
KEYED = AuditConfig(unbalanced.CENTS, completeness.COALESCED)
ROUNDED = AuditConfig(unbalanced.CENTS, completeness.ROUNDED)

VARIANTS = {
    "standard": STANDARD,
    "validated": VALIDATED,
    "concurrent": CONCURRENT,
    "keyed": KEYED,
    "rounded": ROUNDED,
}


class ReportReaders(NamedTuple):
    """DataFrames that read back the two written reports."""

    unbalanced: DataFrame
    completeness: DataFrame

    def summary(self) -> DataFrame:
        """Return each report's row count and sum of absolute finite amounts or differences."""

        def summarize_report(name: str, df: DataFrame, amount_col: str) -> DataFrame:
            return df.agg(
                F.lit(name).alias("report"),
                F.count("*").alias("row_count"),
                money.finite_sum(f"abs({amount_col})").alias("absolute_total"),
            )

        return summarize_report(
            "unbalanced", self.unbalanced, schemas.AMOUNT
        ).unionByName(summarize_report("completeness", self.completeness, "difference"))


@session.tuned
def run(
    spark: SparkSession, gl: str, tb: str, output: str, variant: AuditConfig = STANDARD
) -> ReportReaders:
    """Run all validation, then write both reports under `output`, overwriting previous ones."""
    ledger = variant.read(spark, gl, schemas.LEDGER_SCHEMA)
    balance = variant.read(spark, tb, schemas.BALANCE_SCHEMA)
    unbalanced_path = folders.target(spark, output, UNBALANCED, [gl, tb])
    completeness_path = folders.target(spark, output, COMPLETENESS, [gl, tb])
    if variant.strict:
        _require_only_reports(spark, output)
    steps = [
        partial(write_unbalanced, ledger, unbalanced_path, variant.rule),
        partial(
            write_completeness,
            ledger,
            balance,
            completeness_path,
            variant.reconciliation,
        ),
    ]
    if variant.concurrent:
        return ReportReaders(*session.run_concurrently(spark, *steps))
    return ReportReaders(*[step() for step in steps])


def write_unbalanced(
    ledger: DataFrame, path: str, rule: unbalanced.BalanceRule
) -> DataFrame:
    """Write the unbalanced-journal report, ordered by journal id and line number."""
    with scratch.released(ledger.sparkSession):
        lines = unbalanced.find_unbalanced_lines(ledger, rule)
        return write_dataset(shuffle_and_sort(lines, unbalanced.REPORT_ORDER), path)


def write_completeness(
    ledger: DataFrame, balance: DataFrame, path: str, how: completeness.Reconciliation
) -> DataFrame:
    """Write the completeness report, ordered by unit, year and account."""
    accounts = completeness.reconcile(ledger, balance, how)
    return write_dataset(shuffle_and_sort(accounts, completeness.REPORT_ORDER), path)


def _require_only_reports(spark: SparkSession, output: str) -> None:
    """Raise an error listing any unexpected files in `output`, as this job must not delete them."""
    unexpected_files = set(folders.list_names(spark, output)) - {
        UNBALANCED,
        COMPLETENESS,
    }
    if unexpected_files:
        raise FileExistsError(
            f"{output} must hold only the reports, but has {sorted(unexpected_files)}"
        )
