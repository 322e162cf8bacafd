"""Running totals and as-of joins in ``seq`` order that spread skewed keys across tasks."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, last, lit, max_by, struct, when

from rollbook.functions.numbers import coalesce_zero
from rollbook.functions.rules import ROW
from rollbook.plans.joins import lookup, union_all
from rollbook.plans.scratch import materialize

GROUP_LIMIT_SETTING = "spark.rollbook.maxGroupRows"
DEFAULT_GROUP_LIMIT = 65_536
# Caps only the number of range boundaries; once it is reached, slices grow beyond the group limit.
MAX_SLICES = 100_000


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows a key may have before it is split across tasks."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def find_skewed_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Return the non-null values of ``key`` whose row count exceeds the group limit."""
    counts_df = rows.select(key.alias("key")).dropna().groupBy("key").count()
    return counts_df.where(ROW["count"] > get_group_limit(rows.sparkSession)).select(
        "key"
    )


def compute_range_boundaries(
    rows: DataFrame, value: Column, num_ranges: int
) -> list[float]:
    """Return ascending approximate quantiles that split ``rows`` into about ``num_ranges`` equal-sized ranges."""
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    values_df = rows.select(value.cast("double").alias("value"))
    return sorted(
        set(values_df.approxQuantile("value", probabilities, 0.1 / num_ranges))
    )


@dataclass(frozen=True)
class Queues:
    """Skew-aware window, partitioned by ``key`` and ordered by ``seq``. Each null-key row is its own partition.

    ``cuts`` is empty if no key is skewed. Otherwise it holds the ``seq`` boundaries that split the skewed
    keys (``long_keys``) into slices, which are scanned in parallel and combined using per-slice totals.
    """

    key: Column
    order: tuple[str, ...]
    cuts: list[float]
    long_keys: DataFrame | None = None

    @staticmethod
    def measure(rows: DataFrame, key: Column, *tie_breakers: str) -> "Queues":
        """Detect skewed keys in ``rows`` and compute slice boundaries if there are any."""
        order_cols = tuple(dict.fromkeys(["seq", *tie_breakers]))
        if find_skewed_keys(rows, key).isEmpty():
            return Queues(key, order_cols, [])
        skewed_keys_df = materialize(find_skewed_keys(rows, key))
        skewed_rows_df = lookup(
            rows.select("seq", key.alias("key")), skewed_keys_df, "key", "left_semi"
        )
        num_slices = min(
            math.ceil(skewed_rows_df.count() / get_group_limit(rows.sparkSession)),
            MAX_SLICES,
        )
        return Queues(
            key,
            order_cols,
            compute_range_boundaries(skewed_rows_df, ROW.seq, num_slices),
            skewed_keys_df,
        )

    @property
    def crowded(self) -> bool:
        return bool(self.cuts)

    def count_earlier(
        self, rows: DataFrame, output_col: str, where: Column | None = None
    ) -> DataFrame:
        """Add ``output_col``: the count of preceding rows with the same key that match ``where`` (default: all)."""
        return self.sum_earlier(
            rows, output_col, lit(1) if where is None else where.cast("int")
        )

    def sum_earlier(self, rows: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``output_col``: the sum of ``value`` over preceding rows with the same key, or 0."""
        return self._scan(
            rows,
            output_col,
            F.sum(value),
            F.sum(value),
            F.sum,
            lambda local, offset: coalesce_zero(local) + coalesce_zero(offset),
        )

    def last_earlier(
        self, rows: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add ``output_col``: the last non-null ``value`` among preceding rows with the same key."""
        last_non_null = partial(last, ignorenulls=True)
        latest_in_slice = max_by(value, when(value.isNotNull(), ROW.seq))
        return self._scan(
            rows,
            output_col,
            last_non_null(value),
            latest_in_slice,
            last_non_null,
            coalesce,
        )

    def _scan(
        self,
        rows: DataFrame,
        output_col: str,
        row_agg: Column,
        slice_agg: Column,
        cross_slice_agg: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Run a prefix scan: aggregate over preceding rows in the slice and over preceding slices, then combine both."""
        keyed_df = rows.withColumn("_queue", self.key)
        null_key_salt = when(ROW["_queue"].isNull(), struct(*self.order))
        if not self.crowded:
            local = row_agg.over(
                _preceding_rows_window(self.order, "_queue", null_key_salt)
            )
            return keyed_df.withColumn(output_col, combine(local, lit(None))).drop(
                "_queue"
            )

        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf], inputCol="seq", outputCol="_slice"
        )
        flagged_df = lookup(
            bucketizer.transform(keyed_df),
            self.long_keys.selectExpr("key AS _queue", "true AS _long"),
            "_queue",
        )
        sliced_df = materialize(
            flagged_df.withColumn("_slice", when(ROW["_long"], ROW["_slice"])).drop(
                "_long"
            )
        )
        offsets_df = materialize(
            sliced_df.dropna(subset="_slice")
            .groupBy("_queue", "_slice")
            .agg(slice_agg.alias("total"))
            .select(
                "_queue",
                "_slice",
                cross_slice_agg("total")
                .over(_preceding_rows_window(["_slice"], "_queue"))
                .alias("_far"),
            )
        )
        scanned_df = sliced_df.withColumn(
            output_col,
            row_agg.over(
                _preceding_rows_window(self.order, "_queue", "_slice", null_key_salt)
            ),
        )
        return (
            lookup(scanned_df, offsets_df, ["_queue", "_slice"])
            .withColumn(output_col, combine(ROW[output_col], ROW["_far"]))
            .drop("_queue", "_slice", "_far")
        )


def as_of_join(
    rows: DataFrame, output_col: str, key: Column, events: DataFrame
) -> DataFrame:
    """Add ``output_col``: the ``value`` of the latest row in ``events`` with the same ``key`` and a lower ``seq``.

    Rows and events are unioned and sorted rather than joined pairwise, so the work stays linear
    however many of each share a key.
    """
    timeline = union_all(
        [
            rows.withColumn("_key", key),
            events.selectExpr(
                "seq", "key AS _key", "value AS _value", "true AS _event"
            ),
        ]
    )
    timeline = Queues.measure(timeline, ROW["_key"], "_event").last_earlier(
        timeline, output_col, ROW["_value"]
    )
    return timeline.where(ROW["_event"].isNull()).drop("_key", "_value", "_event")


def _preceding_rows_window(
    order_cols: Sequence[str], *partition_cols: Column | str
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
