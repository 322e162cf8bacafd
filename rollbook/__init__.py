"""Academic records on Spark: reports, audits, ordered admission and cascading changes."""

from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.records import Change, Decision, Records
from rollbook.session import build_session
from rollbook.sources.snapshots import Snapshot, SnapshotStore, open_snapshot

__all__ = [
    "DEFAULT_POLICY",
    "Change",
    "Decision",
    "Policy",
    "Records",
    "Snapshot",
    "SnapshotStore",
    "build_session",
    "open_snapshot",
]
