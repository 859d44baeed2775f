"""A versioned keyed store for streaming results.

Each micro-batch writes the absolute values of the keys it touched under
``<path>/version=<batch id>`` with overwrite, so a replayed batch rewrites the same
version and changes nothing. Readers resolve, per key, the row of the highest version
(optionally below a given version). Every ``snapshot_every`` versions the write holds
all keys instead of the touched ones and is marked as a full snapshot; readers start
from the latest snapshot, so reading cost stays bounded as a stream runs for long.
This is the counter store of the pipeline; any key-value database with idempotent
writes could take its place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedStore:
    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType, snapshot_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.snapshot_every = snapshot_every

    def _fs(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, spark: SparkSession, folder: str) -> list[int]:
        """Version numbers of the ``version=<n>`` children of ``folder`` (Hadoop file system)."""
        p, fs = self._fs(spark, folder)
        if not fs.exists(p):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(p)]
        return [int(n.split("=", 1)[1]) for n in names if n.startswith("version=")]

    def write(self, df: DataFrame, version: int) -> None:
        """Store the rows of one batch (absolute values) as ``version``."""
        spark = df.sparkSession
        rows = df.select(*self.schema.fieldNames())
        full = bool(self.snapshot_every) and version > 0 and version % self.snapshot_every == 0
        if full:
            older = self.read(spark, before=version)
            rows = older.join(rows.select(*self.keys), self.keys, "left_anti").unionByName(rows)
        rows.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        if full:
            marker, fs = self._fs(spark, f"{self.path}/_full/version={version}")
            fs.mkdirs(marker)

    def add(self, sums: DataFrame, version: int, span: str | None = None) -> None:
        """Add a batch's sums (one row per key) to the values of earlier versions.

        ``span`` names a key that is alike for rows of one batch, such as an interval: stored
        rows outside the batch's own span are skipped by their files' statistics.
        Only versions below ``version`` are read, so replaying the batch writes the same
        values again, and a key may get more at any later time.
        """
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        touched = None
        if span:
            sums = sums.persist()
            low, high = sums.agg(F.min(span), F.max(span)).first()
            touched = F.col(span).between(F.lit(low), F.lit(high)) if low is not None else F.lit(False)
        older = self.read(sums.sparkSession, before=version, where=touched).select(*self.keys, *(F.col(c).alias(f"_{c}") for c in values))
        same = F.lit(True)
        for key in self.keys:
            same = same & sums[key].eqNullSafe(older[key])
        total = [(sums[c] + F.coalesce(older[f"_{c}"], F.lit(0))).alias(c) for c in values]
        self.write(sums.join(older, same, "left").select(*(sums[k] for k in self.keys), *total), version)
        if span:
            sums.unpersist()

    def read(self, spark: SparkSession, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Latest row per key, of versions below ``before`` and keys that pass ``where`` if given."""
        written = [v for v in self._versions(spark, self.path) if before is None or v < before]
        if not written:
            return spark.createDataFrame([], self.schema)
        snapshots = [v for v in self._versions(spark, f"{self.path}/_full") if before is None or v < before]
        start = max(snapshots) if snapshots else min(written)
        rows = spark.read.schema(T.StructType(self.schema.fields + [T.StructField("version", T.LongType())])).parquet(
            self.path)
        rows = rows.filter(F.col("version") >= start)
        if before is not None:
            rows = rows.filter(F.col("version") < before)
        if where is not None:
            rows = rows.filter(where)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "version").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
