"""Replay all nine request types as a single log, with the same result as sequential processing.

The types are grouped into four stages, each depending only on earlier ones: departments, the
timetable, students, and enrollments (see ``stages``). Only three checks depend on a later stage:
whether a transfer's grades are high enough, whether a cancellation's refunds are covered, and
whether anything blocks a department from closing (see ``obstacles``). These are resolved by
fixpoint iteration: estimate their results from the stored tables, run the stages, and recompute
the results from the history produced. Each iteration corrects at least the earliest wrong result,
so the replay converges to the correct history.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollbook.functions.rules import ROW, with_verdict
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import union_all
from rollbook.plans.ordering import Queues
from rollbook.plans.scratch import materialize
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.records import Change, Records
from rollbook.schema import CLOSE


def _with_positions(feeds: list[DataFrame]) -> list[DataFrame]:
    """Add each request's zero-based global ``position``, ordered by ``seq`` and then by feed index."""
    sort_keys = union_all(
        df.select("seq", lit(feed_index).alias("feed"))
        for feed_index, df in enumerate(feeds)
    )
    positions = materialize(
        Queues.measure(sort_keys, lit(True), "feed").count_earlier(
            sort_keys, "position"
        )
    )
    positioned_feeds = (
        df.join(positions.where(ROW.feed == feed_index).drop("feed"), "seq")
        for feed_index, df in enumerate(feeds)
    )
    return run_concurrently(
        sort_keys.sparkSession, *(partial(materialize, df) for df in positioned_feeds)
    )
