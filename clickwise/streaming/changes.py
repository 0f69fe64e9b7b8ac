"""Tables kept as the changes of each micro-batch, in plain Parquet.

A batch appends the rows that it changed, with their new values, and marks the
keys that it took out. The current table is the last change of every key, which
Spark works out when the table is read. Nothing stored is rewritten: only a
batch that is replayed after a stop replaces its own changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.sources.tables import matching_paths


def write_batch(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Add the rows of one micro-batch to the table at ``path``; a replay replaces what the batch wrote before."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


class BatchRows:
    """Rows that each micro-batch adds, kept apart by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, batch_id: int, rows: DataFrame) -> None:
        write_batch(rows, self.path, batch_id)

    def batches(self, before: int | None = None) -> list[int]:
        """The batches that hold rows; ``before`` leaves out that batch and later ones."""
        found = matching_paths(self.spark, f"{self.path}/batch_id=*")
        ids = sorted(int(path.rsplit("=", 1)[1]) for path in found)
        return [i for i in ids if before is None or i < before]

    def of_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.path).where(F.col("batch_id") == batch_id).drop("batch_id")

    def before(self, batch_id: int) -> DataFrame | None:
        """The rows of earlier batches, or None if there are none."""
        if not self.batches(batch_id):
            return None
        return self.spark.read.parquet(self.path).where(F.col("batch_id") < batch_id).drop("batch_id")


class ChangeTable(BatchRows):
    """A table with one current row for each value of ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str] | tuple[str, ...]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def current(self, among: DataFrame | None = None, before: int | None = None) -> DataFrame | None:
        """The current rows, or None while nothing is stored.

        ``among`` restricts them to rows whose key columns of that name equal one
        of its rows; ``before`` leaves out that batch and later ones.
        """
        batches = self.batches(before)
        if not batches:
            return None
        rows = self.spark.read.parquet(self.path)
        columns = [c for c in rows.columns if c not in ("removed", "batch_id")]
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        if among is not None:
            rows = rows.join(among.distinct(), among.columns, "left_semi")
        if len(batches) == 1:
            # A batch changes a key only once, so there is nothing to choose from.
            return rows.where(~F.col("removed")).select(*columns)
        values = F.struct("removed", *(c for c in columns if c not in self.keys))
        last = rows.groupBy(*self.keys).agg(F.max_by(values, "batch_id").alias("last"))
        return last.where(~F.col("last.removed")).select(*self.keys, "last.*").select(*columns)

    def change(self, batch_id: int, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Store the new values of changed ``rows`` and take out the keys in ``removed``; once for each batch."""
        changes = rows.withColumn("removed", F.lit(False))
        if removed is not None:
            gone = removed.select(*self.keys).withColumn("removed", F.lit(True))
            changes = changes.unionByName(gone, allowMissingColumns=True)
        self.add(batch_id, changes)

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Make the table equal ``rows``, storing only what differs from before the batch."""
        stored = self.current(before=batch_id)
        if stored is None:
            self.change(batch_id, rows)
            return
        rows = rows.select(*stored.columns)
        gone = stored.select(*self.keys).exceptAll(rows.select(*self.keys))
        self.change(batch_id, rows.exceptAll(stored), gone)
