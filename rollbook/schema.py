"""Schemas for the eight record tables and three request feeds: columns, types, keys and check constraints.

Readers, audits and admission rules all derive their constraints from these definitions.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import length

from rollbook.functions.identifiers import has_course_number, extract_course_prefix
from rollbook.functions.rules import RowLike, any_of

DECIMAL_PLACES = 2

TERM_KEY = ["session", "semester"]
OFFERING_KEY = ["course_id", *TERM_KEY]
STUDENT_TERM_KEY = ["student_id", *TERM_KEY]
ENROLLMENT_KEY = ["student_id", "course_id"]
COHORT_KEY = ["dept_id", "entry_year"]
TEACHING_LOAD_KEY = ["professor_id", "session"]


def _to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{name} {spark_type}" for name, spark_type in types.items())


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length of a string or the precision of a decimal."""

    name: str
    kind: str
    width: int | None = None
    required: bool = False
    unique: bool = False
    parent: str | None = None

    @property
    def spark_type(self) -> str:
        if self.kind == "decimal":
            return f"decimal({self.width},{DECIMAL_PLACES})"
        return "int" if self.kind == "integer" else "string"


@dataclass(frozen=True)
class Table:
    """A record table schema. ``checks`` maps a column to a check constraint that must not evaluate to false."""

    name: str
    key: list[str]
    fields: list[Field]
    checks: dict[str, Callable[[RowLike], Column]] = field(default_factory=dict)

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required or f.name in self.key]

    @property
    def types(self) -> dict[str, str]:
        return {f.name: f.spark_type for f in self.fields}

    @property
    def ddl(self) -> str:
        return _to_ddl(self.types)

    def too_wide(self, row: RowLike) -> Column:
        """Return whether any string in ``row`` exceeds its column's maximum length. Never null."""
        bounded_fields = [f for f in self.fields if f.kind in ("char", "varchar")]
        return any_of(length(row[f.name]) > f.width for f in bounded_fields)

    def lacks_value(self, row: RowLike) -> Column:
        """Return whether any key or required column of ``row`` is null."""
        return any_of(row[name].isNull() for name in self.required)

    def fails_check(self, row: RowLike) -> Column:
        """Return whether ``row`` violates any check constraint. A check that evaluates to null passes."""
        return any_of(~check(row) for check in self.checks.values())


DEPARTMENT = Table(
    "department",
    key=["dept_id"],
    fields=[
        Field("dept_id", "char", 3),
        Field("dept_name", "varchar", 40, required=True, unique=True),
    ],
)

STUDENT = Table(
    "student",
    key=["student_id"],
    fields=[
        Field("student_id", "char", 11),
        Field("first_name", "varchar", 40, required=True),
        Field("last_name", "varchar", 40),
        Field("address", "varchar", 100),
        Field("contact_number", "char", 10, required=True, unique=True),
        Field("email_id", "varchar", 50, unique=True),
        Field("tot_credits", "integer", required=True),
        Field("dept_id", "char", 3, parent="department"),
    ],
    checks={"tot_credits": lambda row: row["tot_credits"] >= 0},
)

COURSES = Table(
    "courses",
    key=["course_id"],
    fields=[
        Field("course_id", "char", 6),
        Field("course_name", "varchar", 20, required=True, unique=True),
        Field("course_desc", "text"),
        Field("credits", "decimal", 6, required=True),
        Field("dept_id", "char", 3, parent="department"),
    ],
    checks={
        "credits": lambda row: row["credits"] > 0,
        "course_id": lambda row: (
            has_course_number(row["course_id"])
            & (extract_course_prefix(row["course_id"]) == row["dept_id"])
        ),
    },
)

STUDENT_COURSES = Table(
    "student_courses",
    key=ENROLLMENT_KEY,
    fields=[
        Field("student_id", "char", 11, parent="student"),
        Field("course_id", "char", 6, parent="courses"),
        Field("session", "varchar", 9, required=True),
        Field("semester", "integer", required=True),
        Field("grade", "decimal", 4, required=True),
    ],
    checks={
        "semester": lambda row: row["semester"].isin(1, 2),
        "grade": lambda row: row["grade"].between(0, 10),
    },
)

PROFESSOR = Table(
    "professor",
    key=["professor_id"],
    fields=[
        Field("professor_id", "varchar", 10),
        Field("professor_first_name", "varchar", 40, required=True),
        Field("professor_last_name", "varchar", 40, required=True),
        Field("office_number", "varchar", 20),
        Field("contact_number", "char", 10, required=True),
        Field("start_year", "integer", required=True),
        Field("resign_year", "integer", required=True),
        Field("dept_id", "char", 3, required=True, parent="department"),
    ],
    checks={"resign_year": lambda row: row["resign_year"] >= row["start_year"]},
)

COURSE_OFFERS = Table(
    "course_offers",
    key=OFFERING_KEY,
    fields=[
        Field("course_id", "char", 6, parent="courses"),
        Field("session", "varchar", 9),
        Field("semester", "integer"),
        Field("professor_id", "varchar", 10, required=True, parent="professor"),
        Field("capacity", "integer"),
        Field("enrollments", "integer"),
    ],
    checks={"semester": lambda row: row["semester"].isin(1, 2)},
)

VALID_ENTRY = Table(
    "valid_entry",
    key=COHORT_KEY,
    fields=[
        Field("dept_id", "char", 3, parent="department"),
        Field("entry_year", "integer"),
        Field("seq_number", "integer", required=True),
    ],
)

STUDENT_DEPT_CHANGE = Table(
    "student_dept_change",
    key=["old_student_id", "new_student_id"],
    fields=[
        Field("old_student_id", "char", 11),
        Field("old_dept_id", "char", 3, required=True, parent="department"),
        Field("new_dept_id", "char", 3, required=True, parent="department"),
        Field("new_student_id", "char", 11),
    ],
)

# In foreign key dependency order: parent tables precede the tables that reference them.
TABLES = {
    table.name: table
    for table in (
        DEPARTMENT,
        STUDENT,
        COURSES,
        STUDENT_COURSES,
        PROFESSOR,
        COURSE_OFFERS,
        VALID_ENTRY,
        STUDENT_DEPT_CHANGE,
    )
}


# Operation types for each feed.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
REGISTER, TRANSFER = "REGISTER", "TRANSFER"
SCHEDULE = "SCHEDULE"
CANCEL = "CANCEL"
RENAME = "RENAME"
CLOSE = "CLOSE"


@dataclass(frozen=True)
class Feed:
    """A table of unvalidated requests, ordered by ``seq``, with the operation type in ``op``.

    ``types`` defines the schema, and ``padded`` lists columns whose trailing spaces are insignificant.
    Processed requests are stored in the ``verdicts`` table, with ``measures`` columns recording their effects.
    """

    name: str
    types: dict[str, str]
    padded: list[str]
    verdicts: str
    measures: dict[str, str]
    redelivers: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return _to_ddl(self.types)


ENROLLMENT_REQUESTS = Feed(
    "enrollment_requests",
    types={
        "seq": "bigint",
        "op": "string",
        "old_row": f"struct<{STUDENT_COURSES.ddl}>",
        "new_row": f"struct<{STUDENT_COURSES.ddl}>",
        "received_at": "timestamp",
    },
    padded=[
        "old_row.student_id",
        "old_row.course_id",
        "new_row.student_id",
        "new_row.course_id",
    ],
    verdicts="enrollment_verdicts",
    measures={"tot_credits": "int"},
    redelivers=True,
)

STUDENT_REQUESTS = Feed(
    "student_requests",
    types={
        "seq": "bigint",
        "op": "string",
        **STUDENT.types,
        "old_student_id": "string",
        "new_student_id": "string",
        "new_dept_id": "string",
    },
    padded=[
        "student_id",
        "contact_number",
        "dept_id",
        "old_student_id",
        "new_student_id",
        "new_dept_id",
    ],
    verdicts="student_verdicts",
    measures={"stored_student_id": "string", "old_dept_id": "string"},
)

CATALOG_REQUESTS = Feed(
    "catalog_requests",
    types={
        "seq": "bigint",
        "op": "string",
        **COURSE_OFFERS.types,
        "dept_id": "string",
        "new_dept_id": "string",
    },
    padded=["course_id", "dept_id", "new_dept_id"],
    verdicts="catalog_verdicts",
    measures={
        "enrollments_removed": "bigint",
        "credits_refunded": "bigint",
        "stored_dept_id": "string",
        "rows_renamed": (
            "struct<students bigint, professors bigint, courses bigint, offerings bigint, enrollments bigint>"
        ),
    },
)

FEEDS = [CATALOG_REQUESTS, STUDENT_REQUESTS, ENROLLMENT_REQUESTS]

EXTRACT_DDL = "line_id bigint, table_name string, cells array<string>"
