"""Compute the amounts that flow between pairs of debit and credit accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark import session
from tickmark.functions import money
from tickmark.functions.keys import all_not_null
from tickmark.operators.joins import Groups, blocked_join
from tickmark.sources.schemas import ACCOUNT, AMOUNT, JOURNAL

# A journal of up to this many lines is netted and paired within one task.
SMALL_JOURNAL_LINES = 1_000
# Approximate limit on lines per task, since a task holds all its journals' net amounts in memory.
LINES_PER_TASK = 600_000


def compute_account_pair_flows(ledger: DataFrame) -> DataFrame:
    """Compute the journal count and total amount for each pair of debit and credit accounts.

    Amounts are netted per journal and account. Each net debit is then allocated pro rata across
    the journal's net credits.
    """
    lines = ledger.filter(all_not_null([JOURNAL, ACCOUNT])).select(
        JOURNAL, ACCOUNT, AMOUNT
    )
    line_counts = lines.groupBy(JOURNAL).count()
    large_journals = Groups.of(
        line_counts.filter(F.col("count") > SMALL_JOURNAL_LINES), [JOURNAL], "count"
    )
    flows = _compute_small_journal_flows(
        large_journals.excluding(lines), ledger.count() - large_journals.covered_rows
    )
    if large_journals.count:
        flows = flows.unionByName(
            _compute_large_journal_flows(large_journals.matching(lines))
        )
    return flows.groupBy("debit_account", "credit_account").agg(
        F.count("*").alias("journal_count"),
        F.expr("sum(debit * (credit / all_credits)) as amount"),
    )


def _compute_net_amounts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(JOURNAL, ACCOUNT).agg(money.finite_sum(AMOUNT).alias("net"))


def _compute_small_journal_flows(lines: DataFrame, max_line_count: int) -> DataFrame:
    """Net the amounts and pair debits with credits using a single shuffle by journal."""
    num_partitions = session.estimate_partition_count(
        lines.sparkSession, max_line_count, LINES_PER_TASK
    )
    repartition_args = [num_partitions] if max_line_count > LINES_PER_TASK else []
    return (
        _compute_net_amounts(lines.repartition(*repartition_args, JOURNAL))
        .groupBy(JOURNAL)
        .agg(F.collect_list(F.struct(ACCOUNT, "net")).alias("nets"))
        .selectExpr(
            "filter(nets, one -> one.net > 0) as debits",
            "filter(nets, one -> one.net < 0) as credits",
            "aggregate(nets, 0D, (total, one) -> total + least(one.net, 0D)) as all_credits",
        )
        .selectExpr(
            "inline(debits) as (debit_account, debit)", "credits", "all_credits"
        )
        .selectExpr("* except (credits)", "inline(credits) as (credit_account, credit)")
    )


def _compute_large_journal_flows(lines: DataFrame) -> DataFrame:
    """Net the amounts by partial aggregation, then distribute the pairing with a blocked join."""
    net_amounts = _compute_net_amounts(lines)
    journal_stats = net_amounts.groupBy(JOURNAL).agg(
        F.expr("count_if(net > 0) as left_rows"),
        F.expr("count_if(net < 0) as right_rows"),
        F.expr("sum(least(net, 0D)) as all_credits"),
    )
    amounts_with_stats = net_amounts.join(journal_stats, JOURNAL)
    debits, credits = (
        amounts_with_stats.filter(condition).withColumnsRenamed(
            {ACCOUNT: f"{side}_account", "net": side}
        )
        for side, condition in [("debit", "net > 0"), ("credit", "net < 0")]
    )
    return blocked_join(debits.drop("all_credits"), credits, [JOURNAL]).drop(JOURNAL)
