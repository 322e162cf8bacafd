"""Resolve dependency chains of requests that move state from key to key, in O(log n) steps.

A ledger pass propagates state across only one link of a chain. Pointer jumping instead speculatively
computes each request's input state, assuming all its predecessors are accepted, so the next pass only
has to verify it. Incorrect speculation costs extra passes but never affects correctness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from rollbook.functions.rules import ROW
from rollbook.plans.iteration import iterate_until
from rollbook.plans.joins import lookup, lookup_by
from rollbook.plans.ordering import as_of_join
from rollbook.plans.scratch import materialize


def with_inherited_state(
    requests: DataFrame,
    source: Column,
    target: Column,
    reason: Column,
    output_state: Column,
    *payload_columns: str
) -> DataFrame:
    """Add each row's ``previous`` request and the state ``inherited`` from it in an ``iterate_to_fixpoint`` pass.

    ``previous`` is the latest earlier request that may still be accepted and whose ``target`` equals this
    row's ``source``. It is a struct of that request's ``seq`` and ``payload_columns``, or null if there is none.
    ``output_state`` is a struct of the state a request propagates; null fields fall back to its own
    inherited values. ``reason`` is the current verdict, "not_found" if the source key appeared not to exist.
    """
    is_candidate = target.isNotNull() & (
        reason.isNull() | (reason == "not_found") | ROW.unsettled
    )
    moves = requests.where(is_candidate).select(
        "seq", source, target, reason, struct("seq", *payload_columns)
    )
    moves = moves.toDF("seq", "source", "key", "reason", "value")
    # A request whose source is missing, and is not written by any earlier request, propagates no state.
    first_writes = moves.groupBy(ROW.key.alias("source")).agg(
        F.min("seq").alias("supplied_at")
    )
    source_may_exist = (ROW.supplied_at < ROW.seq) | ~ROW.reason.eqNullSafe("not_found")
    viable_moves = lookup(moves, first_writes, "source").where(source_may_exist)

    with_previous = materialize(as_of_join(requests, "previous", source, viable_moves))
    links = with_previous.where(is_candidate).select(
        "seq", ROW.previous.seq.alias("link"), output_state.alias("legacy")
    )
    resolved_states = iterate_until(
        links, _pointer_jump, lambda links: links.where(ROW.link.isNotNull()).isEmpty()
    )
    return lookup_by(
        with_previous,
        ROW.previous.seq,
        resolved_states.selectExpr("seq", "legacy AS inherited"),
        "seq",
    )


def _pointer_jump(links: DataFrame) -> DataFrame:
    """Fill each request's null state fields from its predecessor and advance to the predecessor's link."""
    joined = lookup_by(
        links, ROW.link, links.toDF("seq", "next_link", "earlier"), "seq"
    )
    field_names = links.schema["legacy"].dataType.names
    merged_state = struct(
        *(
            coalesce(ROW.legacy[name], ROW.earlier[name]).alias(name)
            for name in field_names
        )
    )
    return joined.select(
        "seq", ROW.next_link.alias("link"), merged_state.alias("legacy")
    )
