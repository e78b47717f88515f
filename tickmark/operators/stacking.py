"""Replication of one year's seed data across fiscal years, to generate inputs of any size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import year_text
from tickmark.functions.keys import journal_id
from tickmark.operators.ordering import range_partition
from tickmark.sources.schemas import (
    BALANCE_KEY,
    DOCUMENT,
    JOURNAL,
    LINE,
    TB_YEAR,
    UNIT,
    YEAR,
)

COPIES_PER_CHUNK = 10
LEDGER_ORDER = [UNIT, DOCUMENT, YEAR, LINE]

# A chunk is split into multiple partitions when it exceeds the maximum row count, or when cores
# would otherwise be idle and each partition still gets the minimum.
MAX_PARTITION_ROWS = 4_000_000
MIN_PARTITION_ROWS = 50_000

# Maximum number of seed rows collected into one array and replicated together.
MAX_RUN_ROWS = 100_000


def stack_ledger(
    seed: DataFrame, copies: int, per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate the ledger, using each copy's index as its fiscal year and rebuilding journal ids.

    Each partition holds rows from one chunk of consecutive copies, sorted by `LEDGER_ORDER`.
    """
    return (
        _replicate_seed(seed, YEAR, LEDGER_ORDER, copies, per_chunk)
        .withColumn(JOURNAL, journal_id(UNIT, DOCUMENT, YEAR))
        .toDF(*seed.columns)
    )


def stack_balance(
    seed: DataFrame, copies: int, per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate the trial balance, using each copy's index as its fiscal year.

    Each partition holds rows from one chunk of consecutive copies, sorted by unit, year and
    account.
    """
    return _replicate_seed(seed, TB_YEAR, BALANCE_KEY, copies, per_chunk).toDF(
        *seed.columns
    )


def _replicate_seed(
    seed: DataFrame, year: str, order: list[str], copies: int, per_chunk: int
) -> DataFrame:
    """Shuffle the seed once per chunk, and generate the chunk's copies after the shuffle.

    Seed rows with the same values in the sort columns before the year, such as a document's lines,
    form a run. Replicating each sorted run as a whole preserves the order, so the output needs
    sorting only if a run exceeds `MAX_RUN_ROWS`.
    """
    if copies < 0 or per_chunk < 1:
        raise ValueError(f"cannot make {copies} copies in chunks of {per_chunk}")
    if copies == 0:
        return seed.limit(0)
    num_cores = seed.sparkSession.sparkContext.defaultParallelism
    num_chunks = math.ceil(copies / per_chunk)
    run_key = order[: order.index(year)]
    seed_rows, longest_run = (
        seed.groupBy(run_key).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not seed_rows:
        return seed
    chunk_rows = seed_rows * min(copies, per_chunk)
    chunk_parallelism = min(
        math.ceil(num_cores / num_chunks), chunk_rows // MIN_PARTITION_ROWS
    )
    chunk_partitions = max(
        math.ceil(chunk_rows / MAX_PARTITION_ROWS), chunk_parallelism, 1
    )
    # A small seed is read by one task. Split it so that task doesn't write every chunk's shuffle.
    num_slices = (
        chunk_partitions * math.ceil(num_cores / chunk_partitions)
        if num_chunks > num_cores
        else chunk_partitions
    )

    seed_order = [name for name in order if name != year]
    needs_split = num_slices > 1
    sliced_df = (
        range_partition(seed, seed_order, num_slices)
        if needs_split
        else seed.withColumn("_slice", F.lit(0))
    )
    first_copy = f"_chunk * {per_chunk}"
    copy_indices = (
        f"sequence({first_copy}, least({first_copy} + {per_chunk}, {copies}) - 1)"
    )
    partition_expr = f"int(_chunk * {chunk_partitions} + _slice div {num_slices // chunk_partitions})"
    years = F.sort_array(F.transform(F.expr(copy_indices), year_text))
    partitioned_df = (
        sliced_df.withColumn(
            "_chunk", F.expr(f"explode(sequence(0, {num_chunks - 1}))")
        )
        .withColumn("_partition", F.expr(partition_expr))
        .repartitionById(num_chunks * chunk_partitions, "_partition")
    )
    if longest_run > MAX_RUN_ROWS:
        replicated_df = partitioned_df.withColumn(year, F.explode(years))
        return replicated_df.select(seed.columns).sortWithinPartitions(*order)
    value_cols = [name for name in seed.columns if name.lower() not in order]
    row_struct = F.struct(*seed_order[len(run_key) :], *value_cols)
    return (
        partitioned_df.groupBy("_partition", "_chunk", *run_key)
        .agg(F.sort_array(F.collect_list(row_struct)).alias("_members"))
        .sortWithinPartitions(*run_key)
        .withColumn(year, F.explode(years))
        .select(*run_key, year, F.inline("_members"))
        .select(seed.columns)
    )
