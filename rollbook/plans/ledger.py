"""Replay requests against running balances, where a rejected request leaves the balance unchanged.

A window function cannot express this, because whether a request adds to a running total depends on
the total itself. A ledger groups the requests by account (a student, a cohort, an offering) and
folds each group in ``seq`` order with Spark's ``aggregate`` function, inside the JVM.

An account with more requests than ``spark.rollbook.maxGroupRows`` is split into pages of that
size. The pages are folded in parallel, so no group or task ever holds an entire skewed account.

For example, to check payments against a budget of 100 per customer::

    ledger = Ledger(
        F.lit(0),
        lambda payment: payment.spent + payment.amount <= 100,
        Posting("spent", ROW.customer, lambda spent, _: spent, lambda spent, payment: spent + payment.amount),
    )
    ledger.replay(payments)  # adds ``spent``, the running total before each payment
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    concat,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from rollbook.functions.rules import ROW, RowLike, any_of, first_match
from rollbook.plans.iteration import Step
from rollbook.plans.joins import lookup
from rollbook.plans.ordering import Queues, get_group_limit
from rollbook.plans.paging import with_opening_balances
from rollbook.plans.scratch import materialize
from rollbook.plans.sieve import Sieve

# ``aggregate`` copies its accumulator at every step, so pages are folded in blocks to keep the accumulator small.
_BLOCK_SIZE = 256

# Called with an account's balance and the request.
BalanceRule = Callable[[Column, RowLike], Column]


@dataclass(frozen=True)
class Posting:
    """Defines how a request reads and updates one account.

    ``account`` is the account key; a request with a null key sees the initial balance.
    ``read`` derives a value (the "reading") from the balance just before the request, which is stored
    in column ``name``; None makes the posting write-only. ``post`` returns the balance after an accepted
    request. ``shifts`` indicates that the account key depends on a reading, so it can change between iterations.
    """

    name: str
    account: Column
    read: BalanceRule | None
    post: BalanceRule
    shifts: bool = False


class Ledger:
    """Running account balances that start at ``initial_balance`` and change only on requests passing ``is_accepted``.

    A balance holds only the changes made by the batch; stored values are carried as request columns.
    With multiple postings, each account evaluates a request using its own recomputed reading and the
    previous readings from the other accounts, so the replay must be repeated until they converge.
    ``identity`` lists the columns that uniquely identify a request.
    """

    def __init__(
        self,
        initial_balance: Column,
        is_accepted: Callable[[RowLike], Column],
        *postings: Posting,
        identity: Sequence[str] = ("seq",),
    ):
        self._opening = initial_balance
        self._accepts = is_accepted
        self._postings = postings
        self._identity = identity
        self.accounts = [posting.account for posting in postings]
        self._readers = [(role, p) for role, p in enumerate(postings) if p.read]
        self._first_readings = {
            p.name: p.read(initial_balance, ROW) for _, p in self._readers
        }
        self._folded = self._fold(ROW.balance, ROW.entries)

    def open(self, requests: DataFrame) -> DataFrame:
        """Initialize missing reading columns from the initial balance, keeping any existing estimates."""
        missing = {
            name: reading
            for name, reading in self._first_readings.items()
            if name not in requests.columns
        }
        return requests.withColumns(missing)

    def replay(self, requests: DataFrame) -> DataFrame:
        """Add the reading columns in one pass, for a ledger whose verdicts have no external dependencies."""
        initialized_df = self.open(requests)
        return self.replayer(initialized_df)(initialized_df)

    def replayer(self, initialized_df: DataFrame, only: Column | None = None) -> Step:
        """Return a step that recomputes the readings.

        Skew is measured once, or in every iteration if any account key can change.
        If ``only`` is given, accounts with no matching request are passed through without a shuffle.
        """
        fold = self._folder(initialized_df)

        def refresh(requests: DataFrame) -> DataFrame:
            entries_df = self._touches(requests)
            if only is None:
                return self._reunite(fold(entries_df))
            stale_df, current_df = _split_by_accounts(
                entries_df, entries_df.where(only).select("_account").distinct()
            )
            return self._reunite(
                fold(stale_df).unionByName(current_df.drop("_account"))
            )

        return refresh

    def reviser(
        self, initialized_df: DataFrame, rarely_shared: bool = False
    ) -> Callable[[DataFrame, Sieve | None], DataFrame]:
        """Return a function that recomputes the readings for the accounts in a Bloom filter.

        The function takes only those accounts' requests, and the filter (None selects all accounts).
        Set ``rarely_shared`` if few requests affect multiple accounts, so that only those are shuffled a second time.
        """
        fold = self._folder(initialized_df)

        def recompute_entries(
            requests: DataFrame, account_filter: Sieve | None
        ) -> DataFrame:
            entries_df = self._touches(requests)
            if account_filter is None or len(self._postings) == 1:
                return fold(entries_df)
            stale_df, current_df = account_filter.split(entries_df, ROW["_account"])
            return fold(stale_df).unionByName(current_df.drop("_account"))

        def revise(requests: DataFrame, account_filter: Sieve | None) -> DataFrame:
            if not rarely_shared or len(self._postings) == 1:
                return self._reunite(recompute_entries(requests, account_filter))
            is_multi_account = any_of(
                account.isNotNull() for account in self.accounts[1:]
            )
            entries_df = materialize(
                recompute_entries(
                    requests.withColumn("_shared", is_multi_account), account_filter
                )
            )
            single_account_df = entries_df.where("NOT _shared").drop("_role")
            return single_account_df.unionByName(
                self._reunite(entries_df.where("_shared"))
            ).drop("_shared")

        return revise

    def _folder(self, initialized_df: DataFrame) -> Step:
        """Return a step that recomputes entry readings. Its input must include every entry of each account in it."""
        has_dynamic_accounts = any(posting.shifts for posting in self._postings)
        cached_pager = (
            None if has_dynamic_accounts else self._pager(self._touches(initialized_df))
        )

        def fold(entries_df: DataFrame) -> DataFrame:
            pager = cached_pager or self._pager(entries_df)
            return self._fresh(pager(entries_df), entries_df.columns)

        return fold

    def _pager(self, reference_df: DataFrame) -> Step:
        """Detect skewed accounts in ``reference_df`` and return a step that groups entries into bounded pages."""
        queues = Queues.measure(reference_df, ROW["_account"], *self._identity, "_role")
        if not queues.crowded:
            return self._whole_pages
        skewed_accounts_df = queues.long_keys.toDF("_account")

        def paginate(entries_df: DataFrame) -> DataFrame:
            skewed_df, unskewed_df = _split_by_accounts(entries_df, skewed_accounts_df)
            return self._whole_pages(unskewed_df).unionByName(
                self._cut_pages(skewed_df, queues)
            )

        return paginate

    def _touches(self, requests: DataFrame) -> DataFrame:
        """Explode requests into one entry per affected account, with at least one entry per request."""
        accounts = posexplode(array(*self.accounts)).alias("_role", "_account")
        return requests.select("*", accounts).where("_role = 0 OR _account IS NOT NULL")

    def _reunite(self, entries_df: DataFrame) -> DataFrame:
        """Merge entries back into one row per request, taking each reading from its own account's entry."""
        if len(self._postings) == 1:
            return entries_df.drop("_role")
        roles = {posting.name: role for role, posting in self._readers}
        agg_sql = ", ".join(
            (
                f"max_by(`{name}`, _role = {roles[name]}) AS `{name}`"
                if name in roles
                else f"first(`{name}`) AS `{name}`"
            )
            for name in entries_df.columns
            if name != "_role"
        )
        return (
            entries_df.groupBy(*self._identity)
            .agg(expr(f"struct({agg_sql}) AS request"))
            .select("request.*")
        )

    def _fold(self, balance: Column, entries: Column) -> Column:
        """Fold ``entries`` into a struct of the closing ``balance`` and each entry's recomputed ``readings``."""
        reading_names = [posting.name for _, posting in self._readers]

        def make_state(balance: Column, readings: Column) -> Column:
            return struct(balance.alias("balance"), readings.alias("readings"))

        def fold_entry(acc: Column, entry: Column) -> Column:
            def next_state(readings: Column) -> Column:
                request = _RequestView(
                    entry, {name: readings[name] for name in reading_names}
                )
                return make_state(
                    self._balance_after(acc.balance, request),
                    concat(acc.readings, array(readings)),
                )

            return _let(self._read(acc.balance, entry), next_state)

        def fold_block(acc: Column, start: Column) -> Column:
            return aggregate(
                F.slice(entries, start, _BLOCK_SIZE),
                make_state(acc.balance, F.slice(acc.readings, 1, 0)),
                fold_entry,
                lambda block: make_state(
                    block.balance, concat(acc.readings, block.readings)
                ),
            )

        empty_readings = array_repeat(
            struct(*(get(entries, 0)[name].alias(name) for name in reading_names)), 0
        )
        block_starts = sequence(lit(1), size(entries), lit(_BLOCK_SIZE))
        return aggregate(block_starts, make_state(balance, empty_readings), fold_block)

    def _read(self, balance: Column, entry: Column) -> Column:
        """Return a struct of an entry's readings, recomputing only the one for its own account."""
        return struct(
            *(
                when(entry["_role"] == role, p.read(balance, entry))
                .otherwise(entry[p.name])
                .alias(p.name)
                for role, p in self._readers
            )
        )

    def _balance_after(self, balance: Column, request: RowLike) -> Column:
        update_cases = (
            (request["_role"] == role, p.post(balance, request))
            for role, p in enumerate(self._postings)
        )
        return when(self._accepts(request), first_match(*update_cases)).otherwise(
            balance
        )

    def _pages(self, entries_df: DataFrame, page: Column) -> DataFrame:
        """Collect sorted ``entries`` per account and page. A request with a null account gets its own page."""
        payload_sql = ", ".join(
            f"`{name}`"
            for name in entries_df.columns
            if name not in ("seq", "_account", "_position")
        )
        entries = expr(
            f"sort_array(collect_list(struct(seq, {payload_sql}))) AS entries"
        )
        null_key_salt = when(ROW["_account"].isNull(), struct(*self._identity)).alias(
            "alone"
        )
        return (
            entries_df.groupBy(
                ROW["_account"].alias("account"), page.alias("page"), null_key_salt
            )
            .agg(entries)
            .drop("alone")
        )

    def _whole_pages(self, entries_df: DataFrame) -> DataFrame:
        """Build one page per account, with the initial ``balance``."""
        return self._pages(entries_df, lit(0)).withColumn("balance", self._opening)

    def _cut_pages(self, entries_df: DataFrame, queues: Queues) -> DataFrame:
        """Split accounts into pages of bounded size, each with the account's ``balance`` at the start of that page."""
        numbered_df = queues.count_earlier(entries_df, "_position")
        pages = materialize(
            self._pages(
                numbered_df,
                expr(f"_position div {get_group_limit(entries_df.sparkSession)}"),
            )
        )
        return with_opening_balances(pages, self._opening, self._folded.balance)

    def _fresh(self, pages: DataFrame, columns: list[str]) -> DataFrame:
        """Fold each page and explode it back into one row per entry, with recomputed readings."""
        zipped_df = pages.select(
            inline(arrays_zip("entries", self._folded.readings.alias("readings")))
        )
        source_by_column = {
            name: "readings" if name in self._first_readings else "entries"
            for name in columns
        }
        return zipped_df.selectExpr(
            *(
                f"{source}.`{name}`"
                for name, source in source_by_column.items()
                if name != "_account"
            )
        )


class _RequestView:
    """Row-like view of an entry during the fold, in which recomputed readings override the previous values."""

    def __init__(self, entry: Column, readings: dict[str, Column]):
        self._entry = entry
        self._readings = readings

    def __getitem__(self, name: str) -> Column:
        return self._readings[name] if name in self._readings else self._entry[name]

    __getattr__ = __getitem__


def _split_by_accounts(
    entries_df: DataFrame, accounts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split entries into those whose account is in ``accounts_df`` and the rest."""
    return lookup(entries_df, accounts_df, "_account", "left_semi"), lookup(
        entries_df, accounts_df, "_account", "left_anti"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return aggregate(array(), value, lambda acc, _: acc, body)
