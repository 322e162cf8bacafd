"""Parsing and validation of student ids (``2022KAE001``), course ids (``KAE101``), sessions and emails."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, instr, lit, right, substr, substring

from rollbook.functions.numbers import parse_integer
from rollbook.functions.rules import first_match


def parse_year(text: Column) -> Column:
    """Parse the leading year of a student id or session, returning null if it is invalid."""
    return parse_integer(substring(text, 1, 4))


def has_invalid_year(text: Column) -> Column:
    """Check whether a non-null student id or session lacks a valid leading year."""
    return text.isNotNull() & parse_year(text).isNull()


def extract_dept_code(student_id: Column) -> Column:
    """Extract the department code from a student id."""
    return substring(student_id, 5, 3)


def parse_serial(student_id: Column) -> Column:
    """Parse the trailing serial number of a student id, returning null if it is invalid."""
    return parse_integer(right(student_id, lit(3)))


def is_malformed_id(student_id: Column) -> Column:
    """Check whether a non-null student id has a non-integer year or serial number."""
    return student_id.isNotNull() & (
        parse_year(student_id).isNull() | parse_serial(student_id).isNull()
    )


def extract_course_prefix(course_id: Column) -> Column:
    """Extract the department code prefix from a course id."""
    return substring(course_id, 1, 3)


def replace_course_prefix(course_id: Column, dept_code: Column) -> Column:
    """Replace a course id's prefix with ``dept_code``, returning null if ``dept_code`` is null."""
    return concat(dept_code, substr(course_id, lit(4)))


def has_course_number(course_id: Column) -> Column:
    """Check whether a course id's prefix is followed by three ASCII digits."""
    return substring(course_id, 4, 3).rlike(r"\A[0-9]{3}\z")


def build_student_email(student_id: Column, suffix: str) -> Column:
    """Build the email address for a student id."""
    return concat(student_id, lit("@"), _build_email_domain(student_id, suffix))


def email_error_reason(email: Column, student_id: Column, suffix: str) -> Column:
    """Return the reason an email does not match a student id, or null if it matches or is null."""
    at_position = instr(email, "@")
    return first_match(
        (at_position == 0, "no_at"),
        (substring(email, 1, 10) != student_id, "wrong_id"),
        (
            substr(email, at_position + 1) != _build_email_domain(student_id, suffix),
            "wrong_domain",
        ),
    )


def _build_email_domain(student_id: Column, suffix: str) -> Column:
    return concat(extract_dept_code(student_id), lit(suffix))
