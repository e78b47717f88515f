"""Group related findings into connected components so they can be investigated together."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark import session
from tickmark.operators import accounts, imbalances
from tickmark.operators.joins import Groups
from tickmark.sources import scratch
from tickmark.sources.schemas import JOURNAL, LEDGER_KEY

# Number of initial iterations that rank nodes by id, which converges fastest on star graphs whose
# centre has a low id.
ORDERED_PASSES = 4


def find_exception_groups(ledger: DataFrame, balance: DataFrame) -> DataFrame:
    """Assign each unbalanced journal to a group of journals linked by unreconciled accounts."""
    unreconciled = accounts.find_unreconciled_accounts(ledger, balance)
    account_id = F.monotonically_increasing_id().alias("account")
    journals, account_lookup = session.run_concurrently(
        ledger.sparkSession,
        lambda: imbalances.keyed_like_lines(imbalances.find_imbalances(ledger)),
        lambda: accounts.prepare_ledger_join(unreconciled, account_id),
    )
    postings = journals.matching(ledger.select(JOURNAL, *LEDGER_KEY)).distinct()
    links = scratch.checkpoint(
        account_lookup.attach(postings).select(JOURNAL, "account")
    )

    # Represent each journal by its lowest account id (the anchor) and link its other accounts to
    # that one. The resulting account-only graph has fewer edges than the journal-account graph.
    anchors = Groups.of(
        links.groupBy(JOURNAL).agg(
            F.min("account").alias("anchor"), F.count("*").alias("links")
        ),
        [JOURNAL],
        "links",
    )
    edges = anchors.look_up(links).selectExpr("anchor as source", "account as target")
    members = anchors.table.selectExpr(JOURNAL, "anchor as account").unionByName(
        links.select("account").distinct(), allowMissingColumns=True
    )
    component_members = scratch.checkpoint(
        with_connected_component(members, "account", edges)
    )
    groups = component_members.groupBy("account").agg(
        F.min(JOURNAL).alias("group_id"),
        F.count(JOURNAL).alias("journal_count"),
        F.count_if(F.isnull(JOURNAL)).alias("account_count"),
    )
    linked_journals = Groups.of(groups, ["account"], "journal_count").look_up(
        component_members.dropna()
    )
    isolated_journals = anchors.excluding(journals.table).selectExpr(
        JOURNAL, f"{JOURNAL} as group_id", "1L as journal_count", "0L as account_count"
    )
    return linked_journals.drop("account").unionByName(isolated_journals)


def with_connected_component(
    rows: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with the representative of its connected component.

    `edges` has the columns `source` and `target`. Each iteration merges every node into its
    lowest-ranked neighbour. Later iterations rank by a freshly seeded hash, which removes a
    fraction of the nodes for any graph shape, so even a long chain takes O(log n) iterations.
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.)
    """
    for iteration in count():
        bidirectional_edges = edges.filter("source != target").selectExpr(
            "stack(2, source, target, target, source) as (source, target)"
        )
        edges, metrics = scratch.materialize_with_metrics(
            scratch.table, bidirectional_edges.distinct(), edges="count(*)"
        )
        if metrics["edges"] == 0:
            return rows
        merges = _compute_merges(
            edges,
            "near" if iteration < ORDERED_PASSES else f"xxhash64({iteration}, near)",
        )
        edges = _apply_merges(_apply_merges(edges, "source", merges), "target", merges)
        rows = _apply_merges(rows, node_col, merges)


def _compute_merges(edges: DataFrame, rank_expr: str) -> Groups:
    """Map each node to the merge target reached after two hops.

    Each hop picks the `near` node (a neighbour or the node itself) with the lowest `rank_expr`.
    """
    next_hops = (
        edges.selectExpr("source as _node", "explode(array(source, target)) as near")
        .groupBy("_node")
        .agg(
            F.expr(f"min_by(near, {rank_expr}) as _into"),
            F.expr("count_if(near != _node) as _degree"),
        )
    )
    one_hop = Groups.of(next_hops, ["_node"], "_degree")
    two_hops = _apply_merges(
        one_hop.table.toDF("start", "reached", "degree"), "reached", one_hop
    )
    return Groups.of(two_hops.toDF(*next_hops.columns), ["_node"], "_degree")


def _apply_merges(rows: DataFrame, node_col: str, merges: Groups) -> DataFrame:
    joined = merges.look_up(rows.withColumnRenamed(node_col, "_node"))
    return joined.withColumn(node_col, F.coalesce("_into", "_node")).select(
        rows.columns
    )
