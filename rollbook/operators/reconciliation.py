"""Detect issues that declared constraints miss: counter drift, unmatched rows and limit violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, struct, substring

from rollbook.functions.identifiers import (
    extract_dept_code,
    is_malformed_id,
    parse_serial,
    parse_year,
)
from rollbook.functions.numbers import coalesce_zero, whole
from rollbook.functions.rules import ROW, first_match
from rollbook.operators.eligibility import logged_ids
from rollbook.operators.reports import class_sizes, term_loads
from rollbook.operators.timetable import teaching_loads
from rollbook.plans.joins import with_membership_flag, lookup, union_all
from rollbook.plans.scratch import materialize
from rollbook.plans.sizing import with_hash_join_hint
from rollbook.policy import DEFAULT_POLICY, Policy
from rollbook.records import Records
from rollbook.schema import (
    COHORT_KEY,
    OFFERING_KEY,
    STUDENT,
    STUDENT_TERM_KEY,
    TEACHING_LOAD_KEY,
)


def parse_student_ids(ids: DataFrame) -> DataFrame:
    """Parse each distinct id in a single-column DataFrame into entry year, department code and serial."""
    student_id = ROW.student_id
    exceeds_width = length(student_id) > STUDENT["student_id"].width
    return (
        ids.toDF("student_id")
        .dropna()
        .distinct()
        .select(
            student_id,
            parse_year(student_id).alias("entry_year"),
            extract_dept_code(student_id).alias("dept_code"),
            parse_serial(student_id).alias("serial"),
            (is_malformed_id(student_id) | exceeds_width).alias("malformed"),
        )
    )


def reconcile_seat_counters(records: Records) -> DataFrame:
    """Compare each offering's stored seat counter with its actual enrollment count and capacity."""
    capacity = ROW.capacity
    stored_count = ROW.enrollments
    actual_count = coalesce_zero("class_size")
    status = first_match(
        (actual_count > capacity, "overbooked"),
        (capacity.isNull() | stored_count.isNull(), "unguarded"),
        ((stored_count >= capacity) & (actual_count < capacity), "falsely_full"),
        (actual_count == capacity, "full"),
    ).otherwise("open")
    return records.course_offers.join(
        class_sizes(records.student_courses), OFFERING_KEY, "left"
    ).select(
        *OFFERING_KEY,
        capacity,
        stored_count.alias("stored_count"),
        actual_count.alias("actual_count"),
        (stored_count - actual_count).alias("drift"),
        status.alias("status"),
    )


def reconcile_cohort_counters(records: Records) -> DataFrame:
    """Compare each cohort's counter with the serials issued to current and transferred students."""
    issued_serials = (
        parse_student_ids(
            records.student.select("student_id").union(logged_ids(records))
        )
        .dropna(subset=["entry_year", "serial"])
        .groupBy(ROW.dept_code.alias("dept_id"), "entry_year")
        .agg(count("*").alias("issued"), F.max("serial").alias("max_serial"))
    )
    next_serial = coalesce_zero("max_serial") + 1
    status = first_match(
        (ROW.seq_number.isNull(), "missing"),
        (ROW.seq_number < next_serial, "behind"),
        (ROW.seq_number > next_serial, "ahead"),
    ).otherwise("ok")
    return issued_serials.join(records.valid_entry, COHORT_KEY, "full").select(
        *COHORT_KEY,
        coalesce_zero("issued").alias("issued"),
        "max_serial",
        "seq_number",
        status.alias("status"),
    )


def find_unoffered_enrollments(records: Records) -> DataFrame:
    """Return enrollments in a course that was not offered that term, with the likely ``cause``."""
    offerings = records.course_offers
    fuzzy_key = struct(
        "course_id", "semester", substring("session", 1, 4).alias("start")
    )
    unmatched = lookup(
        records.student_courses.drop("grade"), offerings, OFFERING_KEY, "left_anti"
    )
    unmatched = with_membership_flag(
        unmatched, "ever_offered", ROW.course_id, offerings.select("course_id")
    )
    unmatched = with_membership_flag(
        unmatched, "nearly_matched", fuzzy_key, offerings.select(fuzzy_key)
    )
    cause = first_match(
        (~ROW.ever_offered, "never_offered"), (ROW.nearly_matched, "session_spelling")
    )
    return unmatched.select(
        "student_id", *OFFERING_KEY, cause.otherwise("other_term").alias("cause")
    )


def find_limit_violations(
    records: Records, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return stored records that violate an admission rule, with the ``observed`` value."""

    def to_report_rows(
        rule: str, df: DataFrame, key_columns: list[str], metric: Column
    ) -> DataFrame:
        person_column, *scope_columns = key_columns
        observed = metric.cast("bigint").alias("observed")
        return df.select(
            lit(rule).alias("rule"),
            ROW[person_column].alias("person_id"),
            *scope_columns,
            observed,
        )

    session_year = parse_year(ROW.session)
    first_year_courses = records.courses.where(
        whole(ROW.credits) == policy.first_year_credits
    )
    restricted_enrollments = lookup(
        records.student_courses,
        with_hash_join_hint(first_year_courses),
        "course_id",
        "left_semi",
    )
    outside_entry_year = restricted_enrollments.where(
        session_year != parse_year(ROW.student_id)
    )
    offerings = lookup(
        records.course_offers,
        records.professor.select("professor_id", "resign_year"),
        "professor_id",
    )
    year_violations = [
        to_report_rows(
            "first_year_only",
            outside_entry_year,
            ["student_id", *OFFERING_KEY],
            session_year,
        ),
        to_report_rows(
            "resigned",
            offerings.where(session_year >= ROW.resign_year),
            ["professor_id", *OFFERING_KEY],
            session_year,
        ),
    ]

    terms = materialize(term_loads(records.student_courses, records.courses))
    totals = terms.groupBy("student_id").agg(F.sum("term_credits").alias("credits"))
    limit_checks = [
        (
            to_report_rows("term_courses", terms, STUDENT_TERM_KEY, ROW.term_courses),
            policy.max_term_courses,
        ),
        (
            to_report_rows(
                "term_credits", terms, STUDENT_TERM_KEY, whole(ROW.term_credits)
            ),
            policy.max_term_credits,
        ),
        (
            to_report_rows("total_credits", totals, ["student_id"], whole(ROW.credits)),
            policy.max_total_credits,
        ),
        (
            to_report_rows(
                "teaching_load",
                teaching_loads(offerings),
                TEACHING_LOAD_KEY,
                ROW.stored_load,
            ),
            policy.max_session_offerings,
        ),
    ]
    return union_all(
        [
            *year_violations,
            *(df.where(ROW.observed > limit) for df, limit in limit_checks),
        ]
    )
