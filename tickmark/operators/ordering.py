"""Sorting and running aggregates that avoid sending an entire group to a single task.

A plain window processes each group in one task. Here the rows are range-partitioned into slices of
equal size, each slice runs its own window, and the aggregate of the preceding slices is merged in.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmark import session
from tickmark.sources import scratch

# Number of rows sampled to determine slice boundaries: per slice, and the overall cap.
SAMPLES_PER_SLICE = 100
MAX_SAMPLE_SIZE = 1_000_000


def range_partition(
    rows: DataFrame, order: Sequence[str], count: int | None = None
) -> DataFrame:
    """Range-partition the rows into slices of roughly equal size, numbered from 0 in `_slice`.

    Ties are broken by source partition id, so a heavily skewed key is spread over adjacent
    slices instead of landing in one.
    """
    return (
        rows.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(*([count] if count else []), *order, "_slice")
        .withColumn("_slice", F.spark_partition_id())
    )


def sort_rows(
    rows: DataFrame, order: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort the rows globally into range partitions, ascending with nulls first."""
    return (
        range_partition(rows, order, num_partitions)
        .drop("_slice")
        .sortWithinPartitions(*order)
    )


def shuffle_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Shuffle and then sort rows that cost more to compute than to shuffle, such as join output.

    Spark runs the stage before a sort twice, first to sample it. The extra shuffle lets the
    sampling pass read the shuffle output instead.
    """
    return sort_rows(rows.repartition(F.spark_partition_id(), order[0]), order)


def with_position(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `position`, the zero-based row number within each group in the given order."""
    return with_sums_before(rows, groups, order, position=F.lit(1))


def with_sums_before(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add each named value's sum over the group's preceding rows (0 for the first row)."""
    sum_exprs = [
        f"coalesce({name}_within, 0) + coalesce({name}_carried, 0) {name}"
        for name in values
    ]
    slices = _materialize_slices(rows, [*groups, *order])
    return _with_running_aggregate(*slices, groups, order, values, F.sum).selectExpr(
        *rows.columns, *sum_exprs
    )


def with_prefix_sum(rows: DataFrame, order: Sequence[str], value: Column) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value`, to rows read directly from files.

    Such input is cheaper to rescan than to checkpoint, so it is shuffled only once.
    """
    running_df = _with_running_aggregate(
        *_assign_slices_by_bounds(rows, order), [], order, {"total": value}, F.sum
    )
    prefix_sum_expr = "coalesce(total_within, 0) + coalesce(total_carried, 0) as before"
    return running_df.selectExpr(*rows.columns, prefix_sum_expr)


def with_maxima_before(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add each named value's maximum over the group's preceding rows (null for the first row)."""
    max_exprs = [f"greatest({name}_within, {name}_carried) {name}" for name in values]
    slices = _materialize_slices(rows, [*groups, *order])
    return _with_running_aggregate(*slices, groups, order, values, F.max).selectExpr(
        *rows.columns, *max_exprs
    )


def pair_by_rank(
    rows: DataFrame, groups: Sequence[str], side_col: str, order: Sequence[str]
) -> DataFrame:
    """Within each group, pair the k-th row where `side_col` is true with the k-th where it's false.

    Returns the grouping columns and the structs `plus` and `minus`, which hold the two rows'
    `order` columns. Unpaired rows are dropped.
    """
    order_struct = F.struct(*order)
    return (
        with_position(
            rows.select(*groups, side_col, *order), [*groups, side_col], order
        )
        .groupBy(*groups, "position")
        .agg(
            F.max(F.when(F.col(side_col), order_struct)).alias("plus"),
            F.max(F.when(~F.col(side_col), order_struct)).alias("minus"),
        )
        .filter("plus is not null and minus is not null")
        .drop("position")
    )


def _materialize_slices(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Checkpoint `range_partition` output, since Spark resamples the bounds on every execution."""
    sliced_df, metrics = scratch.materialize_with_metrics(
        scratch.checkpoint,
        range_partition(rows, order),
        count="coalesce(max(_slice), 0) + 1",
    )
    return sliced_df, metrics["count"]


def _assign_slices_by_bounds(
    rows: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Assign `_slice` without shuffling the rows, by binary search over precomputed bounds."""
    count = session.get_shuffle_partitions(rows.sparkSession)
    keyed_df = rows.withColumn(
        "_key", F.struct(*order, F.spark_partition_id().alias("_source"))
    )
    sample_size = min(SAMPLES_PER_SLICE * count, MAX_SAMPLE_SIZE)
    bounds_expr = f"transform(sequence(1L, {count}), at -> get(keys, int(at * size(keys) div {count})))"
    bounds_df = (
        keyed_df.sample(sample_size / max(rows.count(), sample_size), seed=0)
        .agg(F.sort_array(F.collect_list("_key")).alias("keys"))
        .select(F.array_compact(F.expr(bounds_expr)).alias("bounds"))
    )
    bounds = F.from_json(
        F.lit(bounds_df.select(F.to_json("bounds")).first()[0]), bounds_df.dtypes[0][1]
    )

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= F.col("_key"), index + step
        ).otherwise(index)

    steps = F.lit([1 << bit for bit in reversed(range(count.bit_length()))])
    return (
        keyed_df.withColumn("_slice", F.aggregate(steps, F.lit(0), advance_index)).drop(
            "_key"
        ),
        count,
    )


def _with_running_aggregate(
    sliced_df: DataFrame,
    count: int,
    groups: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate preceding rows in the same slice (`_within`) and in earlier slices (`_carried`)."""
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    row_window = preceding_frame.partitionBy("_slice", *groups).orderBy(*order)
    within_cols = {
        f"{name}_within": agg_func(values[name]).over(row_window) for name in values
    }
    if count == 1:
        return sliced_df.withColumns(
            within_cols | {f"{name}_carried": F.lit(None) for name in values}
        )
    running_df = sliced_df.repartitionById(count, "_slice").withColumns(within_cols)

    # This window has one row per slice. Its key starts with an always-true, non-literal field;
    # otherwise, with no grouping columns, Spark would warn about moving all data to one partition.
    group_key = F.struct(F.col("_slice") >= 0, *groups).alias("_group")
    slice_window = preceding_frame.partitionBy("_group").orderBy("_slice")
    carry_cols = {
        f"{name}_carried": agg_func(F.col(name)).over(slice_window) for name in values
    }
    carry_df = (
        sliced_df.groupBy(group_key, "_slice")
        .agg(*[agg_func(value).alias(name) for name, value in values.items()])
        .withColumns(carry_cols)
        .dropna(how="all", subset=list(carry_cols))
    )
    # Only a slice's first group can start in an earlier slice, so at most one row per slice is
    # broadcast.
    return running_df.select("*", group_key).join(
        F.broadcast(carry_df), ["_group", "_slice"], "left"
    )
