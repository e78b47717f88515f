"""A versioned, merge-on-read Parquet table with atomic overwrites and upserts.

Every write goes to a new numbered folder and is committed by a marker file. A `full` folder holds
a snapshot of the table. A `changes` folder holds a delta of upserted rows and tombstones, so the
cost of an upsert depends on the batch size, not the table size. Versions are never deleted; those
older than the latest snapshot are no longer read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmark.operators.joins import Groups
from tickmark.operators.ordering import sort_rows
from tickmark.sources import folders

MARKER = "_COMMITTED"
DELETED = "_deleted"

# Every COMPACT_AFTER_VERSIONS upserts, deltas are compacted if they have reached COMPACT_AT_SHARE
# of the base size, which bounds write amplification, or MAX_VERSIONS, which bounds listing cost.
COMPACT_AFTER_VERSIONS = 16
COMPACT_AT_SHARE = 0.25
MAX_VERSIONS = 4_096


class Version(NamedTuple):
    number: int
    is_full: bool
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A versioned table in `folder`. An upsert replaces all earlier rows with the same `keys`."""

    spark: SparkSession
    folder: str
    keys: Sequence[str]

    def versions(self) -> list[Version]:
        """Return the active committed versions: the latest snapshot, then any later deltas."""
        committed = []
        for marker in folders.matching(
            self.spark, folders.join_path(self.folder, "*", MARKER)
        ):
            path = marker.removesuffix(f"/{MARKER}")
            number, kind = path.rsplit("/", 1)[1].split(".")
            committed.append(Version(int(number), kind == "full", path))
        latest_snapshot = max(
            (version for version in committed if version.is_full), default=()
        )
        return sorted(version for version in committed if version >= latest_snapshot)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._read(lambda rows: rows)

    def read_near(self, lookup_keys: Groups) -> DataFrame:
        """Read the current rows for the given keys, possibly with a few false positives.

        Other rows are not shuffled. Where data is sorted, files outside the key range are skipped.
        """
        key_ranges = lookup_keys.table.agg(
            *[F.array(F.min(key), F.max(key)) for key in self.keys]
        ).first()
        range_filters = [
            F.col(key).between(*bounds) for key, bounds in zip(self.keys, key_ranges)
        ]
        return self._read(
            lambda rows: lookup_keys.candidates(
                reduce(DataFrame.where, range_filters, rows)
            )
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it has no commits."""
        if self.versions():
            return self.read()
        return self.spark.createDataFrame([], schema).drop(DELETED)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by committing the rows as a new snapshot."""
        self._commit(rows, self._next_number(), "full")

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Upsert rows, whose keys must be unique and non-null. A true `DELETED` deletes the key.

        Streams pass a version `number` derived from the batch, which makes replays idempotent.
        A replayed batch is still computed, because that is what advances the streaming state.
        """
        next_number = self._next_number()
        number = next_number if number is None else number
        if number < next_number:
            rows.write.format("noop").mode("append").save()
            return
        is_deleted = F.col(DELETED) if DELETED in rows.columns else F.lit(False)
        changes_df = rows.withColumns(
            {DELETED: is_deleted, "_version": F.lit(number).cast("long")}
        )
        is_first_commit = next_number == 0
        self._commit(
            changes_df.filter(~is_deleted) if is_first_commit else changes_df,
            number,
            "changes",
        )

    def compact_if_due(self) -> None:
        """Compact the deltas into a new snapshot if the compaction thresholds are met."""
        base, *deltas = self.versions()
        if not deltas or len(deltas) % COMPACT_AFTER_VERSIONS:
            return
        base_size, *delta_sizes = [
            folders.size_in_bytes(self.spark, version.path)
            for version in [base, *deltas]
        ]
        if (
            sum(delta_sizes) >= COMPACT_AT_SHARE * base_size
            or len(delta_sizes) >= MAX_VERSIONS
        ):
            self._commit(sort_rows(self.read(), self.keys), deltas[-1].number, "full")

    def _read(self, prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.folder} holds no finished version")
        scan = self.spark.read.parquet
        snapshot_df = (
            prefilter(scan(versions.pop(0).path)) if versions[0].is_full else None
        )
        if not versions:
            return snapshot_df
        changes_df = prefilter(scan(*[version.path for version in versions]))
        changes_df = self._latest(changes_df) if len(versions) > 1 else changes_df
        upserts_df = changes_df.filter(~F.col(DELETED)).drop(DELETED, "_version")
        if snapshot_df is None:
            return upserts_df
        changed_keys = Groups.of(changes_df.select(*self.keys), self.keys).against(
            snapshot_df
        )
        return changed_keys.excluding(snapshot_df).unionByName(upserts_df)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        ranked_df = changes_df.withColumn("_age", F.row_number().over(version_window))
        return ranked_df.filter("_age = 1").drop("_age")

    def _next_number(self) -> int:
        return max((version.number + 1 for version in self.versions()), default=0)

    def _commit(self, rows: DataFrame, number: int, kind: str) -> None:
        path = folders.join_path(self.folder, f"{number:08d}.{kind}")
        rows.write.parquet(path, mode="overwrite")
        folders.touch(self.spark, folders.join_path(path, MARKER))
