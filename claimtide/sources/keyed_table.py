"""A Parquet table that supports upserts, for clusters without a transactional table format."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide.operators.joins import Lookup
from claimtide.operators.ranking import latest_per_key
from claimtide.sources import files
from claimtide.workspace import materialize

DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as ``snapshots/commit=N`` and ``changes/commit=N`` directories.

    Reads apply later changes to the latest snapshot; a change replaces all rows with its key. An
    upsert therefore writes only the changed rows, and every ``compact_every`` upserts are compacted
    into a new snapshot. A commit becomes visible and immutable once Spark finishes writing it, so a
    job can fail at any point and safely retry its last commit. Concurrent writers are unsupported.

    If ``schema`` is set, reading before the first commit returns an empty DataFrame.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | str | None = None
    compact_every: int = 16

    def last_commit(self) -> int | None:
        """Return the latest completed commit number, or None if there are no commits."""
        snapshot_commit, change_commits = self._live_commits()
        return change_commits[-1] if change_commits else snapshot_commit

    def replace(self, df: DataFrame, commit: int | None = None) -> None:
        """Overwrite the table with ``df`` by writing a new snapshot."""
        self._write(df, "snapshots", self._next_commit() if commit is None else commit)

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Upsert one row per key. A row with ``_deleted`` set to true deletes its key."""
        commit = self._next_commit() if commit is None else commit
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, F.lit(False))
        self._write(df, "changes", commit)
        if len(self._live_commits(commit)[1]) >= self.compact_every:
            self.replace(self.read(commit), commit)

    def merge(self, changes: DataFrame) -> None:
        """Apply ``changes`` as a full new snapshot: a copy-on-write `upsert` for read-heavy tables."""
        self.replace(self._apply(self.read(), materialize(changes)))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of commit ``as_of``, which defaults to the latest."""
        snapshot_commit, change_commits = self._live_commits(as_of)
        if snapshot_commit is None and not change_commits:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing has been committed to {self.path}")
            return self.spark.read.schema(self.schema).parquet()
        if not change_commits:
            return self.spark.read.load(
                self._folder("snapshots", snapshot_commit), "parquet", self.schema
            )
        changelog = self.spark.read.option("basePath", f"{self.path}/changes").parquet(
            *(self._folder("changes", commit) for commit in change_commits)
        )
        latest_changes = (
            latest_per_key(changelog, self.keys, "commit")
            if len(change_commits) > 1
            else changelog
        )
        if snapshot_commit is None:
            return latest_changes.filter(f"NOT {DELETED_COLUMN}").drop(
                DELETED_COLUMN, "commit"
            )
        return self._apply(self.read(snapshot_commit), latest_changes.drop("commit"))

    def superseded(self) -> list[str]:
        """List the directories that no reader or commit retry needs, for a retention job to expire."""
        snapshot_commit, _ = self._live_commits()
        return [
            self._folder(kind, commit)
            for kind in ("snapshots", "changes")
            for commit in self._listed(kind)
            if snapshot_commit is not None and commit < snapshot_commit - 1
        ]

    def _apply(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = Lookup.of(changes.select(*self.keys), self.keys).attach(df, "anti")
        return unchanged.unionByName(
            changes.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
        )

    def _write(self, df: DataFrame, kind: str, commit: int) -> None:
        if self._is_finished(kind, commit):
            # A replayed micro-batch must still be consumed, or its state would not be saved.
            df.write.format("noop").mode("append").save()
        else:
            writer = df.write.mode("overwrite").options(**files.SUCCESS_MARKER_OPTIONS)
            writer.parquet(self._folder(kind, commit))

    def _live_commits(self, as_of: int | None = None) -> tuple[int | None, list[int]]:
        """Return the latest completed snapshot commit and the completed change commits after it."""
        snapshot_commits = reversed(self._listed("snapshots", as_of))
        base_commit = next(
            (n for n in snapshot_commits if self._is_finished("snapshots", n)), None
        )
        change_commits = (
            n
            for n in self._listed("changes", as_of)
            if base_commit is None or n > base_commit
        )
        return base_commit, [
            n for n in change_commits if self._is_finished("changes", n)
        ]

    def _next_commit(self) -> int:
        last_commit = self.last_commit()
        return 0 if last_commit is None else last_commit + 1

    def _listed(self, kind: str, as_of: int | None = None) -> list[int]:
        names = files.list_directory(self.spark, f"{self.path}/{kind}")
        commits = (
            int(name.split("=")[1]) for name in names if name.startswith("commit=")
        )
        return sorted(commit for commit in commits if as_of is None or commit <= as_of)

    def _is_finished(self, kind: str, commit: int) -> bool:
        return files.is_write_complete(self.spark, self._folder(kind, commit))

    def _folder(self, kind: str, commit: int) -> str:
        return f"{self.path}/{kind}/commit={commit}"
