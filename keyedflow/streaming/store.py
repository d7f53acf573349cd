"""Batch-id stores: exactly-once outputs of streaming jobs.

A streaming job writes each micro-batch's output under its batch id
(``<root>/data/batch_id=N``) and then a commit marker
(``<root>/_commits/batch=N``).  A replayed batch overwrites its own folder
and marker, so replaying changes nothing; ``partition_by`` splits each
batch further, e.g. one folder per output topic; readers take only batches with a
marker, so they never see a half-written batch.  Views over the store (the
latest row per key, or the sum of per-batch deltas) are ordinary DataFrame
queries over the committed batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators.tables import latest_by_key


class BatchStore:
    """Per-batch outputs of one streaming job, under ``root``.

    ``view`` declares how the batches combine: ``("latest", keys)`` keeps the
    newest row per key, ``("totals", keys, value)`` sums ``value`` per key.
    With ``consolidate_every`` the store also writes that view as a snapshot
    every so many batches, so a reader (and the job itself, when it continues
    its state) reads the newest snapshot plus the batches after it instead of
    the whole history.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        partition_by: Sequence[str] = (),
        view: tuple | None = None,
        consolidate_every: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.view = view
        self.consolidate_every = consolidate_every if view else None

    @property
    def data_dir(self) -> str:
        return f"{self.root}/data"

    @property
    def commit_dir(self) -> str:
        return f"{self.root}/_commits"

    @property
    def snapshot_dir(self) -> str:
        return f"{self.root}/snapshots"

    def _mark(self, folder: str, batch_id: int) -> None:
        marker = self.spark.createDataFrame([(int(batch_id),)], "committed_batch long")
        marker.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, then mark the batch committed; every
        ``consolidate_every`` batches also write a snapshot of the view."""
        writer = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.data_dir}/batch_id={batch_id}")
        self._mark(self.commit_dir, batch_id)
        if self.consolidate_every and (batch_id + 1) % self.consolidate_every == 0:
            # Built from older snapshots and batches only: never reads the
            # folder it writes, so a replay rewrites the same snapshot.
            snapshot = self._view(before=batch_id + 1, snapshots_before=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{self.snapshot_dir}/batch_id={batch_id}")
            self._mark(f"{self.snapshot_dir}_commits", batch_id)

    def _ids(self, folder: str, before: int | None) -> list[int]:
        try:
            marks = self.spark.read.parquet(folder)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        if before is not None:
            marks = marks.filter(F.col("committed_batch") < before)
        return sorted(r[0] for r in marks.select("committed_batch").distinct().collect())

    def committed(self, before: int | None = None) -> list[int]:
        """Ids of committed batches (optionally only those before ``before``)."""
        return self._ids(self.commit_dir, before)

    def read(self, before: int | None = None, after: int = -1) -> DataFrame:
        """Rows of committed batches (``after < id < before``), with their ``batch_id``."""
        ids = [b for b in self.committed(before) if b > after]
        if not ids:
            schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
            return self.spark.createDataFrame([], schema)
        data = self.spark.read.parquet(self.data_dir)
        return data.filter(F.col("batch_id").isin(ids)).select(
            *self.schema.fieldNames(), F.col("batch_id").cast("long")
        )

    def _view(self, before: int | None, snapshots_before: int | None = None) -> DataFrame:
        """The declared view over committed batches before ``before``,
        starting from the newest snapshot (taken before ``snapshots_before``)."""
        kind, keys = self.view[0], list(self.view[1])
        limit = snapshots_before if snapshots_before is not None else before
        taken = self._ids(f"{self.snapshot_dir}_commits", limit) if self.consolidate_every else []
        base_id = taken[-1] if taken else -1
        rows = self.read(before, after=base_id)
        if taken:
            base = (
                self.spark.read.parquet(f"{self.snapshot_dir}/batch_id={base_id}")
                .select(*self.schema.fieldNames())
                .withColumn("batch_id", F.lit(base_id).cast("long"))
            )
            rows = base.unionByName(rows)
        if kind == "latest":
            return latest_by_key(rows, keys, ["batch_id"]).drop("batch_id")
        value = self.view[2]
        others = [c for c in self.schema.fieldNames() if c not in keys and c != value]
        return rows.groupBy(*keys).agg(F.sum(value).cast(self.schema[value].dataType).alias(value), *[F.first(c).alias(c) for c in others]).select(*self.schema.fieldNames())

    def latest(self, key: Sequence[str], before: int | None = None) -> DataFrame:
        """The latest row per key across committed batches (an upsert view)."""
        if self.view and self.view[0] == "latest" and list(self.view[1]) == list(key):
            return self._view(before)
        return latest_by_key(self.read(before), list(key), ["batch_id"]).drop("batch_id")

    def totals(self, key: Sequence[str], value: str, before: int | None = None) -> DataFrame:
        """Per key, the sum of ``value`` over committed batches (a delta view)."""
        if self.view and self.view[0] == "totals" and list(self.view[1]) == list(key) and self.view[2] == value:
            return self._view(before).select(*key, value)
        return self.read(before).groupBy(*key).agg(F.sum(value).alias(value))
