"""Tables with one row per key, kept as written parts that are merged when read.

Each load or micro-batch adds one numbered part, and a merge function brings the rows of
all parts down to one per key.  Nothing that was written is changed, so a writer that fails leaves the table as
it was, and a micro-batch that runs again replaces its own part.  After some parts the merged table is written as
a whole, and readers start from there: reading costs as much as the table and a few parts, however many were written.

The merge function must give the same result in any grouping of its rows, as "the latest
row of each key" or "the sum per key" do.  It sees the number of the part that a row came from as column
``batch_id``, which it need not keep.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts after which the whole table is written.
EVERY = 20
NUMBER = "batch_id"


class MergedTable:
    """The table below ``folder``, which may be on any storage that Spark writes to."""

    def __init__(self, folder: str, merge: Callable[[DataFrame], DataFrame], every: int = EVERY):
        self.folder, self.merge, self.every = folder, merge, every

    def _written(self, spark: SparkSession, kind: str) -> list[int]:
        """Numbers of the complete parts (``part``) or whole tables (``whole``), in order."""
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{kind}=*/_SUCCESS")
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)

    def next_number(self, spark: SparkSession) -> int:
        """The number after the last part."""
        return max(self._written(spark, "part"), default=-1) + 1

    def rows(self, spark: SparkSession, before: int | None = None, whole_before: int | None = None) -> DataFrame | None:
        """The rows to merge, of parts numbered below ``before`` if it is given; None if there are none.

        They start from a whole table numbered below ``whole_before``, or else ``before``.
        """
        inside = lambda kind, end: [n for n in self._written(spark, kind) if end is None or n < end]
        start = max(inside("whole", before if whole_before is None else whole_before), default=None)
        paths = [(n, f"{self.folder}/part={n}") for n in inside("part", before) if start is None or n > start]
        if start is not None:
            paths.insert(0, (start, f"{self.folder}/whole={start}"))
        parts = [spark.read.parquet(path).withColumn(NUMBER, F.lit(n).cast("long")) for n, path in paths]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The table, one row per key; None if nothing was written."""
        rows = self.rows(spark, before)
        return None if rows is None else self.merge(rows)

    def write(self, rows: DataFrame, number: int) -> None:
        """Add ``rows`` as the part ``number``, in place of an earlier attempt at it."""
        rows.drop(NUMBER).write.mode("overwrite").parquet(f"{self.folder}/part={number}")
        if (number + 1) % self.every == 0:
            whole = self.merge(self.rows(rows.sparkSession, number + 1, number))
            whole.write.mode("overwrite").parquet(f"{self.folder}/whole={number}")

    def merge_in(self, rows: DataFrame) -> None:
        """Add what ``rows`` change in the table; if that is nothing, nothing is written."""
        spark = rows.sparkSession
        now, merged = self.read(spark), self.merge(rows.withColumn(NUMBER, F.lit(self.next_number(spark)).cast("long")))
        if now is not None:
            merged = self.merge(now.withColumn(NUMBER, F.lit(-1).cast("long")).unionByName(
                merged.withColumn(NUMBER, F.lit(0).cast("long")))).exceptAll(now)
        merged = merged.persist()
        try:
            if not merged.isEmpty():
                self.write(merged, self.next_number(spark))
        finally:
            merged.unpersist()
