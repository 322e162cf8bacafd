"""Filter rows by key with a Bloom filter, without shuffling them.

A ``Sieve`` is a Bloom filter stored as a table of 64-bit words. It has at most ``_BLOOM_WORD_COUNT``
rows regardless of the number of keys, so it can always be broadcast. It has no false negatives but
may have false positives, so downstream logic must be correct for those rows as well.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, explode, expr, lit, when, xxhash64

from rollbook.functions.rules import ROW, any_of
from rollbook.plans.scratch import materialize

_BLOOM_WORD_COUNT = 1 << 20
# The low bits of a key's hash select a word, and the high bits select three bits within that word.
_WORD_INDEX_SQL = f"_hash & {_BLOOM_WORD_COUNT - 1}"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter. Keys are hashed as strings, so integers of different widths match. Null keys never match."""

    words: DataFrame

    @staticmethod
    def of(rows: DataFrame, *keys: Column) -> "Sieve":
        """Build a Bloom filter from the values of all ``keys`` in ``rows``."""
        hashes_df = rows.select(
            explode(array(*map(_hash, keys))).alias("_hash")
        ).dropna()
        return Sieve(
            hashes_df.groupBy(expr(_WORD_INDEX_SQL).alias("_word")).agg(
                expr(f"bit_or({_BIT_MASK_SQL}) AS _bits")
            )
        )

    def stored(self) -> "Sieve":
        """Return a materialized copy of the filter for reuse across jobs."""
        return Sieve(materialize(self.words))

    def flag(self, rows: DataFrame, output_col: str, *keys: Column) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether the filter might contain any of a row's ``keys``."""
        rows = rows.withColumn(output_col, lit(False))
        words_df = broadcast(self.words)
        for key in keys:
            probed_df = rows.withColumn("_hash", _hash(key)).join(
                words_df, expr(f"_word = ({_WORD_INDEX_SQL})"), "left"
            )
            might_contain = any_of(
                [ROW[output_col], expr(f"(({_BIT_MASK_SQL}) & ~_bits) = 0")]
            )
            rows = probed_df.withColumn(output_col, might_contain).drop(
                "_hash", "_word", "_bits"
            )
        return rows

    def split(self, rows: DataFrame, *keys: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches on any of ``keys`` and definite non-matches."""
        flagged_df = self.flag(rows, "_held", *keys)
        return flagged_df.where("_held").drop("_held"), flagged_df.where(
            "NOT _held"
        ).drop("_held")

    def keep(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose ``key`` might be in the filter."""
        return self.split(rows, key)[0]


def _hash(key: Column) -> Column:
    return when(key.isNotNull(), xxhash64(key.cast("string")))
