"""Jobs that process a batch of requests and publish the result as a single snapshot version.

Verdicts are committed in the same version as the table changes, and a request that has a verdict
is never reprocessed. Jobs are therefore idempotent and can be rerun after a failure at any point.
A new request that reuses an existing ``seq`` fails the job, since it could not get its own verdict.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from rollbook import schema
from rollbook.functions.rules import ROW
from rollbook.operators import (
    closures,
    enrollment,
    intake,
    registration,
    renames,
    timetable,
    transfers,
)
from rollbook.plans.scratch import materialize, scratch_scope
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.records import Change, Decision, Records
from rollbook.schema import (
    CATALOG_REQUESTS,
    ENROLLMENT_REQUESTS,
    STUDENT_REQUESTS,
    Feed,
)
from rollbook.sources.snapshots import Snapshot, SnapshotStore, open_store
from rollbook.sources.tables import read_requests


class RequestNumberConflictError(ValueError):
    """Raised when a request reuses the number of a different, already processed request. Nothing is published."""


@dataclass(frozen=True)
class RequestJob:
    """Processes the requests in ``feed`` whose operation is in ``ops``, or all requests if ``ops`` is empty."""

    name: str
    feed: Feed
    ops: tuple[str, ...]
    decide: Callable[[Records, DataFrame, Policy], Decision]

    def run(
        self,
        spark: SparkSession,
        snapshot_dir: str,
        request_dir: str,
        policy: Policy = DEFAULT_POLICY,
        output_dir: str | None = None,
    ) -> Snapshot:
        """Apply the requests in ``request_dir`` to the latest snapshot and return the resulting snapshot.

        The new version is written to ``output_dir`` if given, otherwise to ``snapshot_dir``.
        """
        return self.apply(
            open_store(spark, snapshot_dir, output_dir),
            self.read(spark, request_dir),
            policy,
        )

    def read(self, spark: SparkSession, request_dir: str) -> DataFrame:
        """Read this job's requests from ``request_dir``."""
        return read_requests(spark, request_dir, self.feed, *self.ops)

    def apply(
        self, store: SnapshotStore, requests: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> Snapshot:
        """Process pending requests. Nothing is published if there are none and the verdict table exists."""
        base = store.open()
        with scratch_scope(store.spark):
            requests = get_pending_requests(requests, self.feed, base)
            if self.feed.verdicts in base and requests.isEmpty():
                return base
            decision = self.decide(base, requests, policy)
            verdict_change = Change(
                appended={
                    self.feed.verdicts: to_verdict_rows(decision.verdicts, self.feed)
                }
            )
            return store.publish(base, decision.change | verdict_change, self.name)


def get_pending_requests(
    requests: DataFrame, feed: Feed, snapshot: Snapshot
) -> DataFrame:
    """Return requests with no verdict. They are read repeatedly, so are materialized if a shuffle was needed."""
    if feed.verdicts in snapshot:
        return exclude_processed_requests(snapshot[feed.verdicts], requests)
    return materialize(requests) if feed.redelivers else requests


def exclude_processed_requests(
    history: DataFrame, requests: DataFrame, id_col: str = "seq"
) -> DataFrame:
    """Return the requests whose ``id_col`` is not in ``history``, scanning only the batch's id range.

    Raises ``RequestNumberConflictError`` if ``history`` contains a different request with the same id.
    """
    min_id, max_id = requests.agg(F.min(id_col), F.max(id_col)).first()
    payload = struct(*(name for name in requests.columns if name != "received_at"))
    processed = history.where(ROW[id_col].between(min_id, max_id)).select(
        id_col, payload.alias("_known")
    )
    if processed.isEmpty():
        return materialize(requests)
    joined = materialize(requests.join(processed, id_col, "left"))
    if conflict := joined.where(ROW["_known"] != payload).select(id_col).first():
        raise RequestNumberConflictError(
            f"{id_col} {conflict[0]} was already used by a different request"
        )
    return joined.where(ROW["_known"].isNull()).drop("_known")


def to_verdict_rows(verdicts: DataFrame, feed: Feed) -> DataFrame:
    """Conform verdicts to the schema of the feed's verdict table, which all its request types share."""
    measures = (
        (ROW[name] if name in verdicts.columns else lit(None))
        .cast(spark_type)
        .alias(name)
        for name, spark_type in feed.measures.items()
    )
    return verdicts.select(*feed.columns, "accepted", "reason", "message", *measures)


ENROLL = RequestJob("enroll", ENROLLMENT_REQUESTS, (schema.INSERT,), enrollment.enroll)
AMEND = RequestJob("amend", ENROLLMENT_REQUESTS, (schema.UPDATE,), enrollment.amend)
DROP = RequestJob("drop", ENROLLMENT_REQUESTS, (schema.DELETE,), enrollment.drop)
ADD_AND_DROP = RequestJob(
    "add-and-drop", ENROLLMENT_REQUESTS, (), enrollment.add_and_drop
)
REGISTER = RequestJob(
    "register", STUDENT_REQUESTS, (schema.REGISTER,), registration.register
)
TRANSFER = RequestJob(
    "transfer", STUDENT_REQUESTS, (schema.TRANSFER,), transfers.transfer
)
REGISTER_AND_TRANSFER = RequestJob(
    "register-and-transfer", STUDENT_REQUESTS, (), intake.register_and_transfer
)
SCHEDULE = RequestJob(
    "schedule", CATALOG_REQUESTS, (schema.SCHEDULE,), timetable.schedule
)
CANCEL = RequestJob("cancel", CATALOG_REQUESTS, (schema.CANCEL,), timetable.cancel)
REVISE_TIMETABLE = RequestJob(
    "revise-timetable",
    CATALOG_REQUESTS,
    (schema.SCHEDULE, schema.CANCEL),
    timetable.revise,
)
RENAME = RequestJob("rename", CATALOG_REQUESTS, (schema.RENAME,), renames.rename)
CLOSE = RequestJob("close", CATALOG_REQUESTS, (schema.CLOSE,), closures.close)

JOBS = {
    job.name: job
    for feed_jobs in (
        (ENROLL, AMEND, DROP, ADD_AND_DROP),
        (REGISTER, TRANSFER, REGISTER_AND_TRANSFER),
        (SCHEDULE, CANCEL, REVISE_TIMETABLE, RENAME, CLOSE),
    )
    for job in feed_jobs
}
