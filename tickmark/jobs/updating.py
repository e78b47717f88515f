"""Jobs that apply the change feed to stored results.

The feed contains all changes since the ledger was exported and is always applied to that export.
Updates are therefore idempotent, and applying a longer feed is equivalent to a full rebuild.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark import session
from tickmark.functions import money
from tickmark.operators import accounts, changes
from tickmark.operators.joins import Groups
from tickmark.operators.totals import DIFFERENCE, REPORT_FIGURES
from tickmark.sources import folders, readers, scratch
from tickmark.sources.schemas import ACCOUNT_KEY, LINE_KEY
from tickmark.sources.stored import StoredTable
from tickmark.sources.writers import write_dataset

LEDGER_TABLE = "ledger"
INVALID_CHANGES_FILE = "unusable_changes.parquet"
COMPLETENESS_TABLE = "completeness"
HISTORY_FILE = "line_history.parquet"

# Columns stored per account. The feed's contribution is separate so it can be replaced on its own.
_AMOUNT_COLUMNS = [
    "opening_balance",
    "exported_activity",
    "fed_activity",
    "ending_balance",
]
_COUNT_COLUMNS = ["row_count", "exported_lines", "fed_lines"]


def get_ledger_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the ledger table stored under `output`."""
    return StoredTable(spark, folders.join_path(output, LEDGER_TABLE), LINE_KEY)


@session.tuned
def upsert_ledger(spark: SparkSession, gl: str, feed: str, output: str) -> DataFrame:
    """Write a new ledger version with the feed applied, and quarantine invalid changes.

    No new version is written if the latest one was built from the same input files.
    """
    folders.target(spark, output, LEDGER_TABLE, [gl, feed])
    invalid_changes_path = folders.target(
        spark, output, INVALID_CHANGES_FILE, [gl, feed]
    )
    ledger = readers.read_ledger(spark, gl)
    feed_df = readers.read_feed(spark, feed)
    table = get_ledger_table(spark, output)
    input_marker = f"_INPUTS_{folders.digest(spark, gl)}_{folders.digest(spark, feed)}"

    def write_if_changed() -> None:
        versions = table.versions()
        if not versions or input_marker not in folders.list_names(
            spark, versions[-1].path
        ):
            table.replace(changes.apply_feed(ledger, feed_df))
            folders.touch(
                spark, folders.join_path(table.versions()[-1].path, input_marker)
            )

    session.run_concurrently(
        spark,
        write_if_changed,
        lambda: write_dataset(
            changes.filter_invalid_changes(feed_df), invalid_changes_path
        ),
    )
    return table.read()


@session.tuned
def line_history(spark: SparkSession, gl: str, feed: str, output: str) -> DataFrame:
    """Write every version of every ledger line, with the changes that opened and closed it."""
    path = folders.target(spark, output, HISTORY_FILE, [gl, feed])
    ledger = readers.read_ledger(spark, gl)
    feed_df = readers.read_feed(spark, feed)
    with scratch.released(spark):
        return write_dataset(changes.build_line_history(ledger, feed_df), path)


@session.tuned
def refresh_completeness(
    spark: SparkSession, gl: str, tb: str, feed: str, output: str
) -> DataFrame:
    """Upsert changed accounts into the stored report and return those with nonzero feed activity.

    The first run initializes the report from the exported ledger. Later runs aggregate only the
    lines referenced by the feed.
    """
    ledger = readers.read_ledger(spark, gl)
    balance = readers.read_balance(spark, tb)
    feed_df = readers.read_feed(spark, feed)
    path = folders.target(spark, output, COMPLETENESS_TABLE, [gl, tb, feed])
    table = StoredTable(spark, path, ACCOUNT_KEY)

    def get_or_create_report() -> DataFrame:
        if not table.versions():
            exported_totals = accounts.compute_account_totals(
                ledger, balance
            ).withColumnsRenamed(
                {"activity": "exported_activity", "line_count": "exported_lines"}
            )
            table.replace(
                _to_storage_schema(
                    exported_totals.selectExpr("*", "0 fed_activity", "0L fed_lines")
                )
            )
        return table.read()

    report, deltas = session.run_concurrently(
        spark,
        get_or_create_report,
        lambda: Groups.of(changes.compute_account_deltas(ledger, feed_df), ACCOUNT_KEY),
    )
    has_prior_delta = F.expr("fed_activity != 0 or fed_lines != 0")
    affected_accounts = scratch.checkpoint(
        report.filter(has_prior_delta)
        .unionByName(deltas.matching(report.filter(~has_prior_delta)))
        .withColumnsRenamed({"fed_activity": "was_activity", "fed_lines": "was_lines"})
        .join(deltas.table, ACCOUNT_KEY, "full")
    )
    is_stale = " or ".join(
        f"zeroifnull(fed_{name}) != zeroifnull(was_{name})"
        for name in ("activity", "lines")
    )
    table.upsert(_to_storage_schema(affected_accounts.filter(is_stale)))
    table.compact_if_due()
    return _to_storage_schema(affected_accounts.filter("fed_activity != 0")).selectExpr(
        *ACCOUNT_KEY,
        "double(difference - fed_activity) as old_difference",
        "double(difference) as new_difference",
    )


def read_completeness_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the report maintained by `refresh_completeness`, omitting accounts with no rows left."""
    report = StoredTable(
        spark, folders.join_path(output, COMPLETENESS_TABLE), ACCOUNT_KEY
    ).read()
    current_accounts = report.filter(f"{' + '.join(_COUNT_COLUMNS)} > 0")
    return current_accounts.select(*ACCOUNT_KEY, *money.as_doubles(*REPORT_FIGURES))


def _to_storage_schema(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr(
            *ACCOUNT_KEY,
            *[
                f"cast(zeroifnull({name}) as {money.MONEY_TYPE}) as {name}"
                for name in _AMOUNT_COLUMNS
            ],
            *[f"zeroifnull({name}) as {name}" for name in _COUNT_COLUMNS],
        )
        .withColumn("activity", F.expr("exported_activity + fed_activity"))
        .withColumn("difference", F.expr(DIFFERENCE))
    )
