"""SQL fragments shared by the DuckDB reference queries."""

from rollbook.schema import TABLES


def integer(expr: str) -> str:
    """Return SQL that parses the string ``expr`` as a 32-bit integer, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS INTEGER) END"


def year_expr(expr: str) -> str:
    """Return SQL that parses the first four characters of ``expr`` as a year."""
    return integer(f"left({expr}, 4)")


def valid_enrollment_expr(row: str) -> str:
    """Return a SQL predicate checking that the struct or relation ``row`` meets the enrollment column constraints."""
    return f"""(length(rtrim({row}.student_id, ' ')) <= 11 AND length(rtrim({row}.course_id, ' ')) <= 6
        AND length({row}.session) <= 9 AND {row}.semester IN (1, 2) AND {row}.grade BETWEEN 0 AND 10)"""


def _text_array_expr(columns: list[str]) -> str:
    return "[" + ", ".join(f"{name}::VARCHAR" for name in columns) + "]"


PROPOSED_ENROLLMENTS = """(
    SELECT DISTINCT seq, rtrim(new_row.student_id, ' ') AS student_id, rtrim(new_row.course_id, ' ') AS course_id,
           new_row.session AS session, new_row.semester AS semester, new_row.grade AS grade
    FROM enrollment_requests WHERE op = 'INSERT'
)"""

TRANSFER_LOG_IDS = "(SELECT unnest([old_student_id, new_student_id]) AS student_id FROM student_dept_change)"

RECORDS_AS_TEXT = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {_text_array_expr(table.key)} AS key, {_text_array_expr(table.columns)} AS cells FROM {name}"
    for name, table in TABLES.items()
)
