"""Jobs that write audit extracts: exception lines, flagged journals, corrections and a legacy report."""

from pyspark.sql import DataFrame, SparkSession

from tickmark import session
from tickmark.jobs import audit
from tickmark.operators import accounts, entry_tests, imbalances, quality, unbalanced
from tickmark.operators.joins import Groups
from tickmark.operators.ordering import sort_rows
from tickmark.sources import folders, readers, schemas
from tickmark.sources.writers import write_dataset

EXCEPTION_LINES_FILE = "exception_lines.parquet"
CORRECTIONS_FILE = "corrections.parquet"
SELECTED_JOURNALS_FILE = "selected_journals.parquet"
SELECTED_LINES_FILE = "selected_lines.parquet"
SELECTION_SUMMARY_FILE = "selection_summary.parquet"


@session.tuned
def exception_lines(spark: SparkSession, gl: str, tb: str, output: str) -> DataFrame:
    """Write the ledger lines of accounts that fail to reconcile, ordered by account."""
    path = folders.target(spark, output, EXCEPTION_LINES_FILE, [gl, tb])
    ledger = readers.read_ledger(spark, gl)
    balance = readers.read_balance(spark, tb)
    lines = accounts.find_exception_lines(ledger, balance)
    return write_dataset(sort_rows(lines, accounts.EVIDENCE_ORDER), path)


@session.tuned
def journal_entry_tests(
    spark: SparkSession, gl: str, chart: str, output: str
) -> DataFrame:
    """Write the journals flagged by the entry tests, all their lines, and a count per test."""
    journals_path, lines_path, summary_path = (
        folders.target(spark, output, name, [gl, chart])
        for name in (
            SELECTED_JOURNALS_FILE,
            SELECTED_LINES_FILE,
            SELECTION_SUMMARY_FILE,
        )
    )
    ledger = readers.read_ledger(spark, gl)
    account_types = readers.read_validated(spark, chart, schemas.CHART_SCHEMA)
    flagged_journals = write_dataset(
        entry_tests.flag_journals(ledger, account_types), journals_path
    )
    journal_ids = Groups.of(
        flagged_journals.select(schemas.JOURNAL, "line_count"),
        [schemas.JOURNAL],
        "line_count",
    )
    write_dataset(sort_rows(journal_ids.matching(ledger), schemas.LINE_KEY), lines_path)
    write_dataset(entry_tests.summary(flagged_journals), summary_path)
    return flagged_journals


@session.tuned
def corrections(spark: SparkSession, gl: str, output: str) -> DataFrame:
    """Write a balancing line for each unbalanced journal to a dataset separate from the ledger."""
    path = folders.target(spark, output, CORRECTIONS_FILE, [gl])
    return write_dataset(
        imbalances.build_corrections(readers.read_ledger(spark, gl)), path
    )


@session.tuned
def legacy_unbalanced(spark: SparkSession, legacy: str, output: str) -> DataFrame:
    """Write the unbalanced-journal report for an export with decimal amounts and no journal ids."""
    path = folders.target(spark, output, audit.UNBALANCED, [legacy])
    ledger = quality.with_rebuilt_id(readers.read_with_inferred_schema(spark, legacy))
    return audit.write_unbalanced(ledger, path, unbalanced.EXACT)
