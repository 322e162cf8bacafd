"""Track a batch's net changes to one student's courses and credits as a ledger balance.

The balance holds the credit counter (null until the batch sets it), the exact credit delta, the
course and credit deltas per term, and the current term of each course the batch changed. Entries
for terms and courses that return to their stored state are removed, so the balance grows with the
net change rather than the number of requests. The student's stored enrollments are pre-aggregated
and never collected.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    expr,
    lit,
    map_concat,
    map_filter,
    map_zip_with,
    struct,
    when,
)

from rollbook.functions.numbers import CREDIT_SUM_TYPE, coalesce_zero
from rollbook.functions.rules import RowLike

_LOAD_TYPE = f"struct<courses bigint, credits {CREDIT_SUM_TYPE}>"
_BALANCE_TYPE = (
    f"struct<total bigint, credits {CREDIT_SUM_TYPE}, "
    f"loads map<string, {_LOAD_TYPE}>, touched map<string, struct<term string>>>"
)


class CourseChange(NamedTuple):
    """A course added (``sign`` 1) or removed (-1) for a student; a no-op if ``term`` is null.

    ``stored_term`` is the term in which the student was enrolled in it before the batch, or null.
    """

    sign: int
    course_id: Column
    credits: Column
    term: Column
    stored_term: Column


def initial_balance() -> Column:
    """Return the balance of a student with no changes in the batch."""
    return expr(f"CAST(struct(NULL, 0, map(), map()) AS {_BALANCE_TYPE})")


def format_term_key(row: RowLike) -> Column:
    """Format a term as ``semester/session``; null if either part is null."""
    return concat(row.semester.cast("string"), lit("/"), row.session)


def standing(balance: Column, case: RowLike) -> Column:
    """Return the current state of a request's student: the stored values plus the batch's changes so far."""
    term_delta = balance.loads[case.term]
    return struct(
        coalesce(balance.total, case.stored_total).alias("total"),
        (case.exact_credits + balance.credits).alias("exact_credits"),
        (case.term_courses + coalesce_zero(term_delta.courses)).alias("term_courses"),
        (case.term_credits + coalesce_zero(term_delta.credits)).alias("term_credits"),
        _get_enrolled_term(balance, case.course_id, case.stored_term)
        .isNotNull()
        .alias("holds_new"),
        old_term(balance, case).alias("old_term"),
    )


def old_term(balance: Column, case: RowLike) -> Column:
    """Return the term in which the student is currently enrolled in the request's old course, or null."""
    return _get_enrolled_term(balance, case.old_course_id, case.old_stored_term)


def after(balance: Column, total: Column, *changes: CourseChange) -> Column:
    """Return the balance with ``changes`` applied and the credit counter set to ``total``."""
    credits = balance.credits
    term_loads = balance.loads
    changed_courses = balance.touched
    for change in changes:
        has_term = change.term.isNotNull()
        credit_delta = coalesce_zero(when(has_term, change.credits * change.sign))
        credits += credit_delta
        term_loads = map_zip_with(
            term_loads,
            _entry(has_term, change.term, _load(lit(change.sign), credit_delta)),
            _add_loads,
        )
        changed_courses = _update_changed_courses(changed_courses, change)
    term_loads = map_filter(
        term_loads, lambda _, load: (load.courses != 0) | (load.credits != 0)
    )
    return struct(total, credits, term_loads, changed_courses).cast(_BALANCE_TYPE)


def _get_enrolled_term(
    balance: Column, course_id: Column, stored_term: Column
) -> Column:
    return coalesce(balance.touched[course_id], _held(stored_term)).term


def _held(term: Column) -> Column:
    return struct(term.cast("string").alias("term"))


def _load(courses: Column, credits: Column) -> Column:
    return struct(courses, credits).cast(_LOAD_TYPE)


def _add_loads(_term: Column, left: Column, right: Column) -> Column:
    return _load(
        coalesce_zero(left.courses) + coalesce_zero(right.courses),
        coalesce_zero(left.credits) + coalesce_zero(right.credits),
    )


def _entry(condition: Column, key: Column, value: Column) -> Column:
    return when(condition, create_map(key, value)).otherwise(create_map())


def _update_changed_courses(changed_courses: Column, change: CourseChange) -> Column:
    has_term = change.term.isNotNull()
    new_term = change.term if change.sign > 0 else lit(None)
    other_courses = map_filter(
        changed_courses,
        lambda course_id, _: ~has_term | (course_id != change.course_id),
    )
    return map_concat(
        other_courses,
        _entry(
            has_term & ~new_term.eqNullSafe(change.stored_term),
            change.course_id,
            _held(new_term),
        ),
    )
