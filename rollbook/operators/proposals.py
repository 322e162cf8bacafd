"""Denormalize enrollment requests into *cases*: flat rows enriched with all relevant stored state.

The stored tables are joined once here, so evaluating the cases never has to read them again.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    get,
    lit,
    nullif,
    struct,
    when,
)

from rollbook.functions.identifiers import has_invalid_year, parse_year
from rollbook.functions.numbers import CREDIT_SUM_TYPE, MAX_INTEGER, coalesce_zero
from rollbook.functions.rules import ROW, RowLike, any_of, is_true
from rollbook.operators import holdings
from rollbook.operators.changes import (
    adds_row,
    affected_student_id,
    removes_row,
    row_fault,
)
from rollbook.operators.reports import with_credits
from rollbook.plans.dealing import SALT_COLUMN, IS_STORED_COLUMN, copartition_with_salt
from rollbook.plans.joins import lookup, union_all
from rollbook.plans.scratch import materialize
from rollbook.plans.sieve import Sieve
from rollbook.plans.sizing import with_hash_join_hint
from rollbook.records import Records
from rollbook.schema import (
    DELETE,
    ENROLLMENT_KEY,
    INSERT,
    OFFERING_KEY,
    TERM_KEY,
    UPDATE,
)


def free_seats() -> Column:
    """Return capacity minus the stored enrollment count: negative if overbooked, null if either is null."""
    return ROW.capacity.cast("bigint") - ROW.enrollments


def grantable_seats() -> Column:
    """Return ``free_seats``, treating a null capacity as ``MAX_INTEGER`` so the counter cannot overflow."""
    return coalesce(free_seats(), MAX_INTEGER - ROW.enrollments.cast("bigint"))


def first_year_checks(row: RowLike) -> dict[str, Column]:
    """Return the first-year rule's flags: whether the entry or session year is invalid, and whether they differ."""
    return {
        "bad_year": has_invalid_year(row.student_id) | has_invalid_year(row.session),
        "other_year": parse_year(row.student_id) != parse_year(row.session),
    }


def build_proposals(requests: DataFrame) -> DataFrame:
    """Flatten requests into their old and new enrollment columns plus row-level validation results.

    ``only_term`` restricts a drop to an enrollment in that term; it is always null for requests.
    """
    new_row, old_row = ROW.new_row, ROW.old_row
    normalized_columns = {
        "student_id": affected_student_id(),
        "new_row": when(adds_row(), new_row),
        "old_row": when(removes_row() & old_row.student_id.isNotNull(), old_row),
    }
    return (
        requests.withColumns(normalized_columns)
        .withColumns({"fault": row_fault(new_row), **first_year_checks(new_row)})
        .selectExpr(
            "seq",
            "op",
            "student_id",
            *(f"new_row.{name}" for name in (*OFFERING_KEY, "grade")),
            *(f"old_row.{name} AS old_{name}" for name in ENROLLMENT_KEY),
            "CAST(NULL AS string) AS only_term",
            "fault",
            "bad_year",
            "other_year",
        )
    )


def build_admission_cases(
    records: Records, requests: DataFrame, op_types: Collection[str]
) -> DataFrame:
    """Build and materialize the cases for requests that compete for seats in the stored offerings."""
    proposals = build_proposals(requests)
    df = _with_course_details(
        records, _with_old_enrollment(records, proposals, op_types), op_types
    )
    df = df.withColumn("seats_since", lit(0))
    cases = _with_student_state(records, df, proposals, op_types)
    return materialize(cases.drop("old_student_id", "session", "semester", "grade"))


def enrich_proposals(
    records: Records, df: DataFrame, proposals: DataFrame, op_types: Collection[str]
) -> DataFrame:
    """Enrich the output of ``build_proposals`` with stored course and student state.

    ``df`` must include each offering's ``free_seats`` and, in ``seats_since``, the ``seq`` from which
    they are counted. ``proposals`` holds the same proposals in a form that is cheap to scan; it is
    used to filter out unreferenced stored rows before any shuffle.
    """
    courses = _table_or_empty(records.courses, op_types, INSERT, UPDATE)
    df = with_credits(_with_old_enrollment(records, df, op_types), courses, "left")
    return _with_student_state(records, df, proposals, op_types)


def _table_or_empty(
    table: DataFrame, op_types: Collection[str], *dependent_ops: str
) -> DataFrame:
    """Return ``table`` if any of ``dependent_ops`` is in ``op_types``, else empty it so the optimizer prunes the join."""
    return table if set(dependent_ops) & set(op_types) else table.limit(0)


def _with_old_enrollment(
    records: Records, df: DataFrame, op_types: Collection[str]
) -> DataFrame:
    """Add ``old_stored_term`` and ``old_credits``. Rows that do not drop a course skip the shuffle."""
    old_key = ["old_student_id", "old_course_id"]
    drops = df.where(ROW.old_course_id.isNotNull())
    enrollments = Sieve.of(drops, array(*old_key)).keep(
        records.student_courses, array(*ENROLLMENT_KEY)
    )
    enrollments = enrollments.select(
        *ENROLLMENT_KEY, holdings.format_term_key(ROW)
    ).toDF(*old_key, "old_stored_term")
    courses = records.courses.selectExpr(
        "course_id AS old_course_id", "credits AS old_credits"
    )
    drops = lookup(
        lookup(drops, enrollments, old_key),
        with_hash_join_hint(courses),
        "old_course_id",
    )
    if {UPDATE, DELETE}.isdisjoint(op_types):
        return union_all([df, drops.limit(0)])
    return union_all([df.where(ROW.old_course_id.isNull()), drops])


def _with_course_details(
    records: Records, df: DataFrame, op_types: Collection[str]
) -> DataFrame:
    """Add ``credits`` and ``free_seats`` in one join. A course has at most one offering per term, so arrays stay small."""
    offering = struct(*TERM_KEY, grantable_seats().alias("free_seats"))
    terms = (
        _table_or_empty(records.course_offers, op_types, INSERT)
        .groupBy("course_id")
        .agg(collect_list(offering))
    )
    courses = _table_or_empty(records.courses, op_types, INSERT, UPDATE).select(
        "course_id", "credits"
    )
    catalog = courses.join(terms.toDF("course_id", "terms"), "course_id", "full")
    matching_terms = F.filter(
        "terms",
        lambda term: (term.session == ROW.session) & (term.semester == ROW.semester),
    )
    df = lookup(df, with_hash_join_hint(catalog), "course_id")
    return df.withColumn("free_seats", get(matching_terms, 0).free_seats).drop("terms")


def _with_student_state(
    records: Records, df: DataFrame, proposals: DataFrame, op_types: Collection[str]
) -> DataFrame:
    """Add each student's stored state at three levels: overall, per term and per course.

    Requests, enrollments and counters are co-partitioned by student once; window functions then do all three lookups.
    """
    request_counts = materialize(
        proposals.dropna(subset="student_id").groupBy("student_id").count()
    )
    student_filter = Sieve.of(request_counts, ROW.student_id)
    counters = student_filter.keep(records.student, ROW.student_id).selectExpr(
        "student_id", "tot_credits AS stored_total"
    )
    enrollments = _table_or_empty(records.student_courses, op_types, INSERT, UPDATE)
    if INSERT in op_types:
        enrollments = student_filter.keep(enrollments, ROW.student_id)
    else:
        enrollments = Sieve.of(proposals, array(*ENROLLMENT_KEY)).keep(
            enrollments, array(*ENROLLMENT_KEY)
        )
    term = holdings.format_term_key(ROW)
    enrollments = with_credits(
        enrollments.select(*ENROLLMENT_KEY, term.alias("term")),
        _table_or_empty(records.courses, op_types, INSERT),
        "left",
    )
    df = df.withColumns(
        {"giver_id": nullif("old_student_id", "student_id"), "term": term}
    )
    copartitioned = copartition_with_salt(
        df, union_all([enrollments, counters]), request_counts
    )

    def aggregate_stored(
        agg_func: Callable[[Column], Column], value: Column, *keys: str
    ) -> Column:
        is_match = ROW[IS_STORED_COLUMN] & ~any_of(ROW[key].isNull() for key in keys)
        return agg_func(when(is_match, value)).over(
            Window.partitionBy("student_id", SALT_COLUMN, *keys)
        )

    state_columns = {
        "stored_term": aggregate_stored(F.max, ROW.term, "course_id"),
        "stored_total": aggregate_stored(F.max, ROW.stored_total),
        "exact_credits": coalesce_zero(aggregate_stored(F.sum, ROW.credits)).cast(
            CREDIT_SUM_TYPE
        ),
        "term_credits": coalesce_zero(
            aggregate_stored(F.sum, ROW.credits, "term")
        ).cast(CREDIT_SUM_TYPE),
        "term_courses": aggregate_stored(count, ROW.term, "term"),
        "full": is_true((ROW.op == INSERT) & (ROW.free_seats <= 0)),
        "giver": ROW.old_stored_term,
    }
    return (
        copartitioned.withColumns(state_columns)
        .where(~ROW[IS_STORED_COLUMN])
        .drop(IS_STORED_COLUMN, SALT_COLUMN)
    )
