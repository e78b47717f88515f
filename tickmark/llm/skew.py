"""A salted join that mitigates skew by distributing hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.sources import scratch

ROWS_PER_SALT = 100_000
# Caps the broadcast size. Any key beyond the cap accounts for under 1/50,000 of the rows and is
# joined unsalted, which does not change the result.
MAX_HOT_KEYS = 50_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup` on `key`, salting hot keys.

    The `uses` column of `lookup` gives each key's count in `rows` and is dropped from the result.
    `lookup` is materialized first so that Spark knows its true size when choosing a join strategy.
    Rows with a hot key are salted by a hash of `salt_cols`, and the matching lookup rows are
    replicated once per salt value. `how` must be `inner` or `left`.
    """
    lookup, metrics = scratch.materialize_with_metrics(
        scratch.table, lookup, most="coalesce(max(uses), 0)"
    )
    if metrics["most"] <= ROWS_PER_SALT:
        return rows.join(lookup.drop("uses"), key, how)
    hot_keys = F.broadcast(
        lookup.filter(F.col("uses") > ROWS_PER_SALT)
        .groupBy(key)
        .agg(F.ceil(F.max("uses") / ROWS_PER_SALT).alias("salts"))
        .orderBy(F.desc("salts"), key)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.coalesce("salts", F.lit(1))
    left = rows.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), num_salts)
    )
    salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))
    right = lookup.join(hot_keys, key, "left").withColumn("salt", salt_values)
    return (
        left.drop("salts")
        .join(right.drop("salts", "uses"), [key, "salt"], how)
        .drop("salt")
    )
