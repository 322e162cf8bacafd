"""Find the balance with which each page of a crowded account opens, without folding them in turn.

Many open pages are tried at once from the balance reached so far. That balance is right for every
page up to the first one that changes it; the later ones are tried again from there. Limits let an
account accept few requests, so few of its pages change anything. The number tried at once grows
for as long as none does, which keeps the wasted work within a constant factor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit, min_by, to_json, when

from rollbook.functions.rules import ROW
from rollbook.plans.iteration import iterate_until
from rollbook.plans.joins import lookup

_PAGE_KEY = ["account", "page"]
# How many pages are tried after a change, and the factor by which that grows.
_REACH = 16


def with_opening_balances(
    pages: DataFrame, opening: Column, closing: Column
) -> DataFrame:
    """Add the opening ``balance`` to stored pages, which are numbered from 0 in each account.

    ``opening`` is the balance of page 0, and ``closing`` what a page makes of its ``balance``.
    """

    def step(heads: DataFrame) -> DataFrame:
        trials = _repartition_pages(
            pages, heads.where(ROW.distance.between(0, ROW.reach - 1))
        )
        # A generator, so that the optimizer does not copy the fold into the filter.
        trials = trials.select(
            "account", "distance", "balance", explode(array(closing)).alias("closing")
        )
        # Compared as text, because a balance may hold maps.
        changes = trials.where(to_json(array("closing")) != to_json(array("balance")))
        firsts = changes.groupBy("account").agg(
            F.min("distance"), min_by("closing", "distance")
        )
        return _advance(
            lookup(heads, firsts.toDF("account", "changed_at", "closing"), "account")
        )

    # ``distance`` counts from the account's first open page, so it is negative once a page is settled.
    heads = pages.select(
        *_PAGE_KEY,
        opening.alias("balance"),
        ROW.page.alias("distance"),
        lit(_REACH).alias("reach"),
    )
    heads = iterate_until(
        heads, step, lambda heads: heads.where(ROW.distance >= 0).isEmpty()
    )
    return _repartition_pages(pages, heads.select(*_PAGE_KEY, "balance"))


def _advance(heads: DataFrame) -> DataFrame:
    """Settle the pages up to the first change, or all that were tried if there was none."""
    distance = ROW.distance - coalesce(ROW.changed_at + 1, ROW.reach)
    return heads.select(
        *_PAGE_KEY,
        when(ROW.distance > ROW.changed_at, ROW.closing)
        .otherwise(ROW.balance)
        .alias("balance"),
        distance.alias("distance"),
        when(ROW.changed_at.isNull() & (distance >= 0), ROW.reach * _REACH)
        .otherwise(_REACH)
        .alias("reach"),
    )


def _repartition_pages(pages: DataFrame, heads: DataFrame) -> DataFrame:
    """Pages with their heads, dealt out evenly: they compress so well that one file holds very many."""
    return pages.join(heads, _PAGE_KEY).repartition(*_PAGE_KEY)
