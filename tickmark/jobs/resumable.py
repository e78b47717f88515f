"""Resumable audit job that records its progress per fiscal year.

Each year is audited independently, treating null, NaN and infinite amounts as 0. The inputs are
read once and staged with one partition per unfinished year. Both reports are also partitioned by
year. A third table marks a year as finished once both its reports are written; any year without
that marker is reprocessed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmark import session
from tickmark.functions import dates, money
from tickmark.jobs.audit import COMPLETENESS, UNBALANCED
from tickmark.operators import totals, unbalanced
from tickmark.operators.joins import Groups
from tickmark.operators.ordering import shuffle_and_sort
from tickmark.sources import folders, readers, scratch
from tickmark.sources.schemas import (
    ACCOUNT_KEY,
    BALANCE_SCHEMA,
    JOURNAL,
    LEDGER_SCHEMA,
    TB_YEAR,
    YEAR,
)
from tickmark.sources.writers import write_dataset

FINISHED = "finished_years.parquet"
FINISHED_SCHEMA = "fiscal_year string, unbalanced_lines long, account_count long, failing_accounts long"

# Number of years audited concurrently, so that a small year does not leave cores idle.
YEARS_AT_ONCE = 4


@session.tuned
def run(spark: SparkSession, gl: str, tb: str, output: str) -> DataFrame:
    """Audit the years not yet marked as finished in `output`. Return one row for every year."""
    ledger = readers.read_ledger(spark, gl)
    balance = readers.read_balance(spark, tb)
    for name in (UNBALANCED, COMPLETENESS, FINISHED):
        folders.target(spark, output, name, [gl, tb])
    with scratch.released(spark):
        finished = Groups.of(
            finished_years(spark, output).select(_partition_label("fiscal_year")),
            ["year"],
        )
        ledger_path = _stage_rows(ledger, YEAR, finished)
        balance_path = _stage_rows(balance, TB_YEAR, finished)

        def audit_partition(year: str) -> None:
            inputs = _read(spark, ledger_path, year, LEDGER_SCHEMA), _read(
                spark, balance_path, year, BALANCE_SCHEMA
            )
            audit_year(*inputs, output, year)

        staged_names = {
            *folders.list_names(spark, ledger_path),
            *folders.list_names(spark, balance_path),
        }
        audits = [
            partial(audit_partition, name)
            for name in sorted(staged_names)
            if name.startswith("year=")
        ]
        for start in range(0, len(audits), YEARS_AT_ONCE):
            session.run_concurrently(spark, *audits[start : start + YEARS_AT_ONCE])
    return finished_years(spark, output)


def finished_years(spark: SparkSession, output: str) -> DataFrame:
    """Return the years whose reports are complete, with the number of findings in each."""
    path = folders.join_path(output, FINISHED)
    paths = [path] if folders.exists(spark, path) else []
    return spark.read.schema(FINISHED_SCHEMA).parquet(*paths, recursiveFileLookup=True)


def audit_year(ledger: DataFrame, balance: DataFrame, output: str, folder: str) -> None:
    """Write one year's partition of both reports, then mark the year as finished."""

    def write_partition(rows: DataFrame, name: str) -> DataFrame:
        return write_dataset(rows, folders.join_path(output, name, folder))

    lines = unbalanced.find_unbalanced_lines(ledger, unbalanced.FINITE_CENTS, YEAR)
    lines = lines.withColumnRenamed(YEAR, "fiscal_year")
    lines = write_partition(
        shuffle_and_sort(lines, unbalanced.REPORT_ORDER), UNBALANCED
    )
    accounts = totals.reconcile_tables(ledger, balance)
    accounts = accounts.select(*ACCOUNT_KEY, *money.as_doubles(*totals.REPORT_FIGURES))
    accounts = write_partition(shuffle_and_sort(accounts, ACCOUNT_KEY), COMPLETENESS)
    findings = (
        lines.unionByName(accounts, allowMissingColumns=True)
        .groupBy("fiscal_year")
        .agg(
            F.count(JOURNAL).alias("unbalanced_lines"),
            F.count("difference").alias("account_count"),
            F.count_if(money.is_off("difference")).alias("failing_accounts"),
        )
    )
    write_partition(findings, FINISHED)


def _partition_label(year: str) -> Column:
    """Build a path-safe partition value: "none" for a null year, a hash for an invalid one.

    Directory names cannot distinguish null from empty or hold arbitrary strings.
    """
    return (
        F.when(dates.parse_year(year).isNotNull(), F.col(year))
        .when(F.isnull(year), "none")
        .otherwise(F.concat(F.lit("other-"), F.sha2(year, 224)))
        .alias("year")
    )


def _stage_rows(rows: DataFrame, year: str, finished: Groups) -> str:
    path = folders.join_path(scratch.new_folder(rows.sparkSession, "years"), "rows")
    finished.excluding(rows.select("*", _partition_label(year))).write.parquet(
        path, partitionBy="year"
    )
    return path


def _read(
    spark: SparkSession, staged: str, folder: str, schema: StructType
) -> DataFrame:
    paths = folders.matching(spark, folders.join_path(staged, folder))
    return spark.read.schema(schema).parquet(*paths)
