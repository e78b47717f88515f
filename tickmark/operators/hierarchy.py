"""Roll up account totals through the chart of accounts and the ownership hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.operators import accounts, totals
from tickmark.operators.joins import Groups
from tickmark.sources.schemas import ACCOUNT_KEY

# Self-joins of the known paths per iteration. Five joins multiply the path length by six.
JOINS_PER_PASS = 5


def compute_lineages(tree: DataFrame, node_col: str, parent_col: str) -> Groups:
    """Compute each node's `lineage`: the node itself and its ancestors, without duplicates.

    A path ends at a null parent, a parent missing from `tree`, or a cycle. Paths are extended by
    whole paths (pointer jumping), so the number of iterations is logarithmic in the depth.
    """
    paths = tree.selectExpr(
        node_col, f"array({node_col}) as lineage", f"{parent_col} as next"
    )
    while True:
        path_lookup = Groups.of(paths.toDF("next", "further", "after"), ["next"])
        paths = path_lookup.table.toDF(node_col, "lineage", "next")
        if paths.filter("next is not null").isEmpty():
            return Groups.of(paths.drop("next"), [node_col])
        for _ in range(JOINS_PER_PASS):
            paths = path_lookup.look_up(paths).selectExpr(
                node_col,
                "array_union(lineage, coalesce(further, array())) as lineage",
                "after as next",
            )
        paths = paths.withColumn(
            "next", F.expr("if(array_contains(lineage, next), null, next)")
        )


def roll_up_chart(ledger: DataFrame, balance: DataFrame, chart: DataFrame) -> DataFrame:
    """Aggregate the totals of each chart entry and its descendants by year, across all units."""
    keys = ["account_number", "fiscal_year"]
    account_totals = totals.reconcile_totals(
        totals.aggregate_ledger(ledger, keys),
        totals.aggregate_balance(balance, keys),
        keys,
    )
    return (
        _explode_ancestors(
            account_totals, chart, "account_number", "parent_account_number"
        )
        .filter("fiscal_year is not null")
        .groupBy(*keys)
        .agg(*accounts.build_figure_aggregates())
    )


def consolidate(ledger: DataFrame, balance: DataFrame, units: DataFrame) -> DataFrame:
    """Aggregate the totals of each unit in `units` and its subsidiaries by year and account."""
    account_totals = accounts.compute_account_totals(ledger, balance)
    return (
        _explode_ancestors(
            account_totals, units, "business_unit_code", "parent_unit_code"
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(F.count("*").alias("unit_count"), *accounts.build_figure_aggregates())
    )


def _explode_ancestors(
    rows: DataFrame, tree: DataFrame, node_col: str, parent_col: str
) -> DataFrame:
    return (
        compute_lineages(tree, node_col, parent_col)
        .attach(rows)
        .withColumn(node_col, F.explode("lineage"))
    )
