"""Streaming jobs that incrementally update the two audit reports as ledger files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.functions import money
from tickmark.functions.keys import all_not_null
from tickmark.operators import totals, unbalanced
from tickmark.operators.joins import Groups
from tickmark.operators.ordering import sort_rows
from tickmark.operators.totals import DIFFERENCE, FIGURES, REPORT_FIGURES
from tickmark.sources import folders, readers
from tickmark.sources.schemas import ACCOUNT_KEY, JOURNAL, LEDGER_SCHEMA
from tickmark.sources.stored import DELETED, StoredTable
from tickmark.streaming.running import Arrivals, build_upsert_sink

UNBALANCED_TABLE = "unbalanced_journals"
COMPLETENESS_TABLE = "completeness"
BALANCES_TABLE = "balances"

# A micro-batch usually spans few fiscal years, so the stored balances are sorted by year first.
BALANCE_ORDER = ["fiscal_year", "business_unit_code", "account_number"]


def unbalanced_journals(spark: SparkSession, gl: Arrivals, output: str) -> DataFrame:
    """Maintain a table of journals unbalanced by a cent or more, deleting them once balanced."""
    table = StoredTable(
        spark, folders.target(spark, output, UNBALANCED_TABLE, [gl.path]), [JOURNAL]
    )
    evaluated_df = unbalanced.evaluate_journals(gl.read(spark, LEDGER_SCHEMA))
    journals_df = evaluated_df.withColumn(DELETED, ~F.col("unbalanced")).drop(
        "unbalanced"
    )

    def drop_noop_deletes(batch_df: DataFrame, version: int) -> DataFrame:
        """Drop deletes for journals not in the table. Most balance and were never stored."""
        existing_df = table.read_or_empty(journals_df.schema).select(
            JOURNAL, F.lit(True).alias("listed")
        )
        joined_df = Groups.of(existing_df, [JOURNAL]).look_up(batch_df)
        return joined_df.filter(f"listed or not {DELETED}").drop("listed")

    gl.run(
        spark,
        output,
        {
            UNBALANCED_TABLE: build_upsert_sink(
                journals_df, table, prepare=drop_noop_deletes
            )
        },
    )
    return table.read_or_empty(journals_df.schema)


def completeness(spark: SparkSession, gl: Arrivals, tb: str, output: str) -> DataFrame:
    """Maintain a completeness report reconciling the ledger stream with a static trial balance.

    The report is initialized with every trial balance account and zero activity. Null, NaN and
    infinite amounts are treated as 0, and rows with a null key column are ignored.
    """
    balances_table, report_table = (
        StoredTable(
            spark, folders.target(spark, output, name, [gl.path, tb]), ACCOUNT_KEY
        )
        for name in (BALANCES_TABLE, COMPLETENESS_TABLE)
    )
    key_not_null = all_not_null(ACCOUNT_KEY)
    if not balances_table.versions():
        balances_df = totals.aggregate_balance(readers.read_balance(spark, tb)).filter(
            key_not_null
        )
        balances_table.replace(sort_rows(balances_df, BALANCE_ORDER))
    if not report_table.versions():
        report_table.replace(
            _format_report(balances_table.read().withColumn("activity", F.lit(0)))
        )

    def reconcile_batch(batch_df: DataFrame, version: int) -> DataFrame:
        changed_accounts = Groups.of(batch_df, ACCOUNT_KEY)
        return _format_report(
            changed_accounts.table.join(
                balances_table.read_near(changed_accounts), ACCOUNT_KEY, "left"
            )
        )

    activity_df = totals.aggregate_ledger(gl.read(spark, LEDGER_SCHEMA)).filter(
        key_not_null
    )
    gl.run(
        spark,
        output,
        {
            COMPLETENESS_TABLE: build_upsert_sink(
                activity_df, report_table, prepare=reconcile_batch
            )
        },
    )
    return report_table.read()


def _format_report(accounts_df: DataFrame) -> DataFrame:
    return (
        accounts_df.withColumns({column: F.zeroifnull(column) for column in FIGURES})
        .withColumn("difference", F.expr(DIFFERENCE))
        .select(*ACCOUNT_KEY, *money.as_doubles(*REPORT_FIGURES))
    )
