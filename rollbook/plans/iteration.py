"""Iterate a DataFrame transformation to a fixpoint, with truncated lineage and bounded storage."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from rollbook.functions.rules import ROW
from rollbook.plans.scratch import ScratchTables, materialize

logger = logging.getLogger(__name__)

Step = Callable[[DataFrame], DataFrame]
# Takes all rows and their ``unsettled`` subset, and returns the revised rows and the remaining rows.
Revision = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]

# Typical batches converge within this many iterations, so they never incur the cost of ``leap``.
_PASSES_BEFORE_LEAP = 6
# Each revision adds a filter to the plan of the untouched rows, until the full table is materialized again.
_REVISIONS_PER_WRITE = 6


def iterate_until(
    state: DataFrame, step: Step, should_stop: Callable[[DataFrame], bool]
) -> DataFrame:
    """Apply ``step`` at least once, until ``should_stop`` returns true for its result.

    Each iteration is checkpointed to shared storage before the previous checkpoint is deleted, so
    losing an executor costs at most one iteration.
    """
    previous_tables = ScratchTables(state.sparkSession)
    for iteration in count(1):
        current_tables = ScratchTables(state.sparkSession)
        with current_tables.tracking():
            state = materialize(step(state))
        previous_tables.discard()
        previous_tables = current_tables
        logger.debug("pass %d written", iteration)
        if should_stop(state):
            return state


def iterate_to_fixpoint(
    initial_df: DataFrame,
    step: Step,
    convergence_col: Column,
    where: Column | None = None,
    leap: Step | None = None,
) -> DataFrame:
    """Apply ``step`` to ``initial_df`` until ``convergence_col`` stops changing in all rows matching ``where``.

    This evaluates requests that compete for several resources in parallel. A verdict depends only
    on requests with a lower ``seq``, so each iteration corrects at least the earliest wrong verdict
    and leaves earlier ones intact. The loop therefore always terminates, with the same verdicts as
    sequential processing. The iteration count is the length of the longest chain of verdicts that
    invalidate one another, regardless of the number of requests.

    ``leap`` is a speculative step that speeds up convergence on long chains. It runs after 6, 12,
    24, ... iterations, so even if it is wrong, the gap between runs eventually suffices to converge.

    The input to ``step`` has an ``unsettled`` flag marking the rows that changed in the previous
    iteration. ``step`` must pass through any columns it does not use.
    """
    changed = ~convergence_col.eqNullSafe(ROW["_watched"])
    is_unconverged = changed if where is None else changed & where
    iteration_counter = count()

    def run_iteration(rows: DataFrame) -> DataFrame:
        quotient, remainder = divmod(next(iteration_counter), _PASSES_BEFORE_LEAP)
        if leap and not remainder and quotient.bit_count() == 1:
            rows = materialize(leap(rows))
        return (
            step(rows.withColumn("_watched", convergence_col))
            .withColumn("unsettled", is_unconverged)
            .drop("_watched")
        )

    initial_state = initial_df.withColumn("unsettled", lit(True))
    return iterate_until(
        initial_state, run_iteration, lambda rows: rows.where("unsettled").isEmpty()
    ).drop("unsettled")


def iterate_to_fixpoint_incremental(
    rows: DataFrame, revisions: Sequence[Revision], leap: Step | None = None
) -> DataFrame:
    """Apply ``revisions`` round-robin to a large materialized table until no row is ``unsettled``.

    This is the incremental variant of ``iterate_to_fixpoint``. Larger batches need more iterations,
    but the later ones change very few rows. Only the rows that a revision touches are therefore
    shuffled and written, and the rest are treated as converged.
    ``leap`` runs after 12, 24, ... full rounds of revisions, and must flag the rows it invalidates as ``unsettled``.
    """
    revision_cycle = cycle(revisions)
    write_counter = count()

    def apply_revisions(rows: DataFrame) -> tuple[DataFrame, bool]:
        quotient, remainder = divmod(next(write_counter), 2 * len(revisions))
        if leap and not remainder and quotient.bit_count() == 1:
            rows = materialize(leap(rows))
        changed_df = rows.where("unsettled")
        for _ in range(_REVISIONS_PER_WRITE):
            revised_df, untouched_df = next(revision_cycle)(rows, changed_df)
            revised_df = materialize(revised_df)
            rows = revised_df.unionByName(
                untouched_df.withColumn("unsettled", lit(False))
            )
            changed_df = revised_df.where("unsettled")
            if changed_df.isEmpty():
                return rows, True
        return rows, False

    current_tables = ScratchTables(rows.sparkSession)
    while True:
        with current_tables.tracking():
            rows, converged = apply_revisions(rows)
        if converged:
            return rows.drop("unsettled")
        previous_tables = current_tables
        current_tables = ScratchTables(rows.sparkSession)
        with current_tables.tracking():
            rows = materialize(rows)
        previous_tables.discard()


def compose_steps(*steps: Step) -> Step:
    """Return a single step that applies ``steps`` in order."""
    return lambda rows: reduce(lambda result, step: step(result), steps, rows)
