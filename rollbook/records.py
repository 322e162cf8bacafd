"""A lazily loaded collection of record tables, and the change sets that operators apply to them."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from rollbook.plans.iteration import Step
from rollbook.plans.sieve import Sieve
from rollbook.schema import TABLES

REMOVED_COLUMN = "_removed"

# A transform that updates the values in each row of a table and passes unknown columns through.
Rewrite = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Patch:
    """Upserts and deletes matched on ``key``. Entries in ``rows`` flagged ``_removed`` are tombstones."""

    key: list[str]
    rows: DataFrame

    @staticmethod
    def of(
        key: list[str], put: DataFrame | None = None, remove: DataFrame | None = None
    ) -> "Patch":
        """Build a patch that deletes the keys in ``remove`` and upserts the rows in ``put``."""
        upserts = None if put is None else put.withColumn(REMOVED_COLUMN, lit(False))
        if remove is None:
            return Patch(key, upserts)
        tombstones = remove.select(*key, lit(True).alias(REMOVED_COLUMN))
        return Patch(
            key,
            (
                tombstones
                if put is None
                else upserts.unionByName(tombstones, allowMissingColumns=True)
            ),
        )

    @staticmethod
    def rewriting(key: list[str], df: DataFrame, rewrite: Rewrite) -> "Patch":
        """Build a patch from the rows that ``rewrite`` changes, adding a tombstone for the old key if it changes."""
        before = col("_before")
        after = struct(*df.columns)
        changed_df = rewrite(df.withColumn("_before", after)).where(before != after)
        key_changed = struct(*(before[name].alias(name) for name in key)) != struct(
            *key
        )
        tombstone = when(key_changed, before.withField(REMOVED_COLUMN, lit(True)))
        versions = array(tombstone, after.withField(REMOVED_COLUMN, lit(False)))
        return Patch(
            key, changed_df.select(inline(versions)).dropna(subset=REMOVED_COLUMN)
        )

    def applied_to(self, df: DataFrame) -> DataFrame:
        unchanged_df = df.join(self.rows, self.key, "left_anti")
        return unchanged_df.unionByName(
            self.rows.where(~col(REMOVED_COLUMN)), allowMissingColumns=True
        ).select(df.columns)


@dataclass(frozen=True)
class Change:
    """A set of table overwrites, appends and patches to apply atomically."""

    replaced: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)
    patched: dict[str, Patch] = field(default_factory=dict)

    def __or__(self, other: "Change") -> "Change":
        """Combine two changes that touch different tables."""
        return Change(
            self.replaced | other.replaced,
            self.appended | other.appended,
            self.patched | other.patched,
        )


@dataclass(frozen=True)
class Decision:
    """The result of processing a batch: each request with its verdict, and the changes from accepted requests."""

    verdicts: DataFrame
    change: Change


class Records:
    """Lazily loaded tables, accessed by name as ``records.student`` or ``records["student"]``."""

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = cache(load)

    @staticmethod
    def of(**tables: DataFrame) -> "Records":
        """Create a ``Records`` from existing DataFrames."""
        return Records(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError:
            raise AttributeError(f"there is no table named {name!r}") from None

    def near(
        self, name: str, key_values: DataFrame, only: Step | None = None
    ) -> DataFrame:
        """Return a superset of the table's rows whose first key column is in the single-column ``key_values``.

        ``only`` is an optional additional filter.
        """
        return only(self[name]) if only else self[name]

    def around(self, name: str, lookup_df: DataFrame, columns: list[str]) -> DataFrame:
        """Return the table's rows that match ``lookup_df`` on ``columns``, possibly with a few false positives.

        ``columns[0]`` must be the table's first key column.
        """
        key = struct(*columns)
        return self.near(
            name,
            lookup_df.select(columns[0]),
            only=partial(Sieve.of(lookup_df, key).keep, key=key),
        )

    def narrowed(self, **key_values: DataFrame) -> "Records":
        """Return the same tables, using ``near`` to prune reads of the named ones by the given key values."""
        return Records(
            lambda name: (
                self.near(name, key_values[name]) if name in key_values else self[name]
            )
        )

    def after(self, change: Change) -> "Records":
        """Return a view of the tables with ``change`` applied. Nothing is written."""

        def load(name: str) -> DataFrame:
            if name in change.replaced:
                return change.replaced[name]
            if name in change.appended:
                return self[name].unionByName(change.appended[name])
            if name in change.patched:
                return change.patched[name].applied_to(self[name])
            return self[name]

        return Records(load)


def patches(records: Records, rewrites: dict[str, Rewrite]) -> Change:
    """Build a change that patches only the rows modified by each table's rewrite."""
    return Change(
        patched={
            name: Patch.rewriting(TABLES[name].key, records[name], rewrite)
            for name, rewrite in rewrites.items()
        }
    )


def build_table_replacements(records: Records, rewrites: dict[str, Rewrite]) -> Change:
    """Build a change that overwrites each table with the output of its rewrite."""
    return Change({name: rewrite(records[name]) for name, rewrite in rewrites.items()})
