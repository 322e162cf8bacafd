"""Merge-on-read table storage in layered Parquet directories, so small changes need only small writes and reads.

Each layer either appends rows or patches older layers with upserts and deletes. The newest layers
are compacted once their combined size reaches that of the preceding layer, so both the layer count
and write amplification are logarithmic. Large layers are hash-partitioned into buckets on the first
key column.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from rollbook.plans.iteration import Step
from rollbook.plans.joins import union_all
from rollbook.records import REMOVED_COLUMN
from rollbook.sources.files import HadoopFileSystem

BUCKET_BYTES_SETTING = "spark.rollbook.bucketBytes"
DEFAULT_BUCKET_BYTES = 1 << 30
# Compacting fewer layers than this is not worth the cost.
MIN_LAYERS_TO_COMPACT = 5
# A layer written without a size estimate is rewritten into buckets if it exceeds this multiple of the bucket size.
_OVERSIZE_FACTOR = 4


def compute_bucket_id(column: str, num_buckets: int) -> Column:
    """Hash ``column`` to a bucket ID.

    Bucket counts are powers of two, so the ID for a smaller count is this ID modulo that count.
    """
    return pmod(xxhash64(column), num_buckets)


@dataclass(frozen=True)
class Layer:
    """A Parquet directory of ``size`` bytes with one partition per non-empty bucket.

    ``buckets`` is the bucket count, or 0 for an unbucketed input.
    """

    path: str
    size: int | None = None
    buckets: int = 0
    patches: bool = False

    @staticmethod
    def write(
        df: DataFrame, path: str, key: list[str], expected_bytes: int = 0
    ) -> "Layer":
        """Write ``df`` as a layer, deriving the bucket count from ``expected_bytes``.

        A keyed layer with no size estimate is rewritten into buckets if it far exceeds the target bucket size.
        """
        spark = df.sparkSession
        bucket_bytes = int(
            spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        num_buckets = 1 << (expected_bytes // bucket_bytes).bit_length() if key else 1
        if num_buckets == 1:
            bucketed_df = df.withColumn("bucket", lit(0))
        else:
            bucketed_df = df.withColumn(
                "bucket", compute_bucket_id(key[0], num_buckets)
            ).hint("rebalance", "bucket")
        bucketed_df.write.partitionBy("bucket").parquet(path)
        fs = HadoopFileSystem(spark)
        layer = Layer(path, fs.size(path), num_buckets, REMOVED_COLUMN in df.columns)
        if key and not expected_bytes and layer.size > _OVERSIZE_FACTOR * bucket_bytes:
            layer = Layer.write(
                spark.read.parquet(path).drop("bucket"),
                f"{path}-bucketed",
                key,
                layer.size,
            )
            fs.delete(path)
        return layer

    def read(
        self, spark: SparkSession, ddl: str, bucket_ids: Collection[int] | None
    ) -> DataFrame:
        reader = spark.read.schema(
            f"{ddl}, {REMOVED_COLUMN} boolean" if self.patches else ddl
        )
        if not self.buckets:
            return reader.parquet(self.path)
        partitions = set(HadoopFileSystem(spark).names(self.path))
        partitions &= {
            f"bucket={bucket_id % self.buckets}"
            for bucket_id in (range(self.buckets) if bucket_ids is None else bucket_ids)
        }
        return reader.parquet(
            *(f"{self.path}/{partition}" for partition in sorted(partitions))
        )


@dataclass(frozen=True)
class StoredTable:
    """A table stored as layers, oldest first. ``ddl`` is None for an input whose schema has not been validated."""

    layers: list[Layer]
    key: list[str]
    ddl: str | None = None

    @property
    def paths(self) -> list[str]:
        return [layer.path for layer in self.layers]

    def sizes(self, fs: HadoopFileSystem) -> list[int]:
        return [
            fs.size(layer.path) if layer.size is None else layer.size
            for layer in self.layers
        ]

    def read(
        self,
        spark: SparkSession,
        bucket_ids: Collection[int] | None = None,
        only: Step | None = None,
    ) -> DataFrame:
        """Read the table's current rows, optionally pruned to ``bucket_ids`` and filtered by ``only``.

        Bucket IDs refer to the layer with the most buckets.
        """
        df = self._stacked(spark, bucket_ids, only)
        if bucket_ids is not None:
            df = df.where(
                compute_bucket_id(
                    self.key[0], max(layer.buckets for layer in self.layers)
                ).isin(list(bucket_ids))
            )
        return (
            df.where(~col(REMOVED_COLUMN).eqNullSafe(True)).drop(REMOVED_COLUMN)
            if REMOVED_COLUMN in df.columns
            else df
        )

    def with_layer(self, spark: SparkSession, layer: Layer) -> "StoredTable":
        """Return the table with ``layer`` appended, compacting the newest layers if needed. An empty layer is a no-op."""
        if not layer.size:
            return self
        layers = [*self.layers, layer]
        sizes = (
            [*self.sizes(HadoopFileSystem(spark)), layer.size]
            if len(layers) >= MIN_LAYERS_TO_COMPACT
            else []
        )
        for start in range(len(sizes) - MIN_LAYERS_TO_COMPACT + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                to_compact = replace(self, layers=layers[start:])
                compacted_df = (
                    to_compact._stacked(spark, None)
                    if start
                    else to_compact.read(spark)
                )
                layers[start:] = [
                    Layer.write(
                        compacted_df,
                        f"{layer.path}-merged",
                        self.key,
                        sum(sizes[start:]),
                    )
                ]
                break
        return replace(self, layers=layers)

    def _stacked(
        self,
        spark: SparkSession,
        bucket_ids: Collection[int] | None,
        only: Step | None = None,
    ) -> DataFrame:
        """Union the layers and drop rows superseded by a later patch. Tombstones are retained."""
        layer_dfs = [layer.read(spark, self.ddl, bucket_ids) for layer in self.layers]
        patch_key_dfs = [
            layer_dfs[level].select(*self.key, lit(level).alias("_level"))
            for level, layer in enumerate(self.layers)
            if layer.patches and level
        ]
        layer_dfs = list(map(only, layer_dfs)) if only else layer_dfs
        if not patch_key_dfs:
            return union_all(layer_dfs)
        combined_df = union_all(
            layer_df.withColumn("_level", lit(level))
            for level, layer_df in enumerate(layer_dfs)
        )
        patched_keys = union_all(patch_key_dfs).toDF(
            *(f"_patched_{name}" for name in self.key), "_patch_level"
        )
        is_superseded = [col(name) == col(f"_patched_{name}") for name in self.key] + [
            expr("_level < _patch_level")
        ]
        return combined_df.join(patched_keys, is_superseded, "left_anti").drop("_level")
