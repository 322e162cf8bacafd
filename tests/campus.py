"""Generate a small random campus dataset in which nearly every request conflicts with another.

All names, phone numbers and emails are made up, and values are corrupted on purpose for the tests.
"""

import random
from datetime import timedelta
from decimal import Decimal

from rollbook.schema import TABLES
from tests.model import Registrar, round_credits, strip_row_padding
from tests.support import change, make_enrollment

DEPTS_WITH_STUDENTS = ["AAA", "BBB", "c1c"]
DEPTS_WITHOUT_STUDENTS = ["DDD", "EEE", "FFF", "GGG", "HHH", "III"]
UNUSED_DEPT_CODES = ["XXX", "YYY", "ZZZ", "ORP"]
SESSIONS = ["2022-2023", "2022-2023", "2023-2024", "2022-23"]
CREDITS = ["0.25", "1.5", "2", "2.5", "3", "4", "4.5", "5.25", "9", "12"]
GRADES = [
    "0",
    "4.99",
    "5",
    "8.5",
    "8.5",
    "9",
    "9.25",
    "9.5",
    "10",
    "10",
    "10",
    "10",
    "10",
    "10",
]
OP_WEIGHTS = {
    "INSERT": 36,
    "UPDATE": 14,
    "DELETE": 7,
    "REGISTER": 8,
    "TRANSFER": 9,
    "SCHEDULE": 14,
    "CANCEL": 6,
    "RENAME": 3,
    "CLOSE": 3,
}
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    " 2 ",
    "+1",
    "01",
    "-0",
    "-3",
    "1,5",
    "2.0",
    "7.125",
    "7.500",
    "100",
    "10.01",
    "1e1",
    "2\n",
]
EDGE_CASE_CELLS += [
    "2147483648",
    "0" * 45 + "1",
    "9" * 45,
    "٣",
    "AAA١٢٣",
    "AAA12\n",
    "\U0001d11e" * 3,
    "a|b",
]


def generate_campus(seed, requests=900):
    """Generate rows for every input table.

    Requests are sampled against a reference model that applies the accepted ones, so they refer to
    both the initial records and records that earlier requests inserted, updated or deleted.
    """
    rng = random.Random(seed)
    tables = _generate_record_tables(rng)
    generator = _RequestGenerator(rng, tables)
    feeds = {"enrollment_requests": [], "student_requests": [], "catalog_requests": []}
    seq = -40
    for op in rng.choices(list(OP_WEIGHTS), list(OP_WEIGHTS.values()), k=requests):
        feed, fields = getattr(generator, op.lower())()
        # Different feeds may use the same seq.
        seq += rng.randrange(bool(feeds[feed]) and feeds[feed][-1]["seq"] == seq, 4)
        request = fields | {"seq": seq, "op": op if rng.random() > 0.01 else op.lower()}
        feeds[feed].append(request)
        generator.current.decide(strip_row_padding(request))

    for request in feeds["enrollment_requests"]:
        request["received_at"] += timedelta(
            minutes=request["seq"] + rng.choice([0, 0, 0, 900])
        )
    feeds["enrollment_requests"] += rng.sample(
        feeds["enrollment_requests"], requests // 40
    )
    for rows in feeds.values():
        rng.shuffle(rows)
    return tables | feeds | {"import_rows": _generate_extract(rng, tables)}


def _generate_record_tables(rng):
    dept_codes = DEPTS_WITH_STUDENTS + DEPTS_WITHOUT_STUDENTS
    # ORP is a course prefix without a department.
    course_credits = {
        f"{code}10{n}": Decimal(rng.choice(CREDITS))
        for code in [*dept_codes, "ORP"]
        for n in range(3)
    }
    cohorts = [
        (code, year) for code in DEPTS_WITH_STUDENTS for year in (2021, 2022, 2023)
    ]
    student_ids = [
        f"{year}{code}00{serial}" for code, year in cohorts for serial in range(1, 5)
    ]
    student_ids += ["20x2AAA001", "2022AAA0001"]
    courses_by_student = {
        student_id: rng.sample(sorted(course_credits), rng.choice([0, 2, 3, 5, 12]))
        for student_id in student_ids
    }

    def make_student(index, student_id):
        total_credits = rng.choice(
            [
                round_credits(
                    sum(map(course_credits.get, courses_by_student[student_id]))
                )
            ]
            * 16
            + [0, 7, 58, 58]
        )
        own_email = f"{student_id}@{student_id[4:7]}.example.edu"
        conflicting_email = f"2022BBB{index + 5:03}@BBB.example.edu"
        email = rng.choice([own_email] * 4 + [None, conflicting_email])
        dept_id = student_id[4:7] if rng.random() > 0.08 else None
        return (
            student_id,
            "Zoë",
            rng.choice([None, ""]),
            'Hall "7"\nRoom 1',
            f"{index:010}",
            email,
            total_credits,
            dept_id,
        )

    def make_offering(course_id, session, semester):
        same_dept = course_id[:3] in dept_codes and rng.random() > 0.15
        professor_dept = (
            course_id[:3]
            if same_dept
            else rng.choice(dept_codes + DEPTS_WITH_STUDENTS * 4)
        )
        capacity = rng.choice([None, 0, 2, 3, 4, 50])
        enrollment_count = rng.choice([None, 0, 0, 1, 3])
        return (
            course_id,
            session,
            semester,
            f"P{professor_dept}",
            capacity,
            enrollment_count,
        )

    terms = [
        (session, semester) for session in sorted(set(SESSIONS)) for semester in (1, 2)
    ]
    rows_by_table = {
        "department": [(code, f"Department {code}") for code in dept_codes],
        "student": [
            *(
                make_student(index, student_id)
                for index, student_id in enumerate(student_ids)
            ),
            ("2022OLD001", "Kim", None, None, "0000000099", None, 0, "AAA"),
        ],
        "courses": [
            (
                course_id,
                f"Course {course_id}",
                rng.choice([None, "", "text"]),
                credits,
                dept_id,
            )
            for course_id, credits in course_credits.items()
            for dept_id in [
                (
                    course_id[:3]
                    if course_id[:3] in dept_codes and rng.random() > 0.1
                    else None
                )
            ]
        ],
        "student_courses": [
            (
                student_id,
                course_id,
                rng.choice(SESSIONS),
                rng.choice([1, 1, 2]),
                Decimal(rng.choice(GRADES)),
            )
            for student_id in student_ids
            for course_id in courses_by_student[student_id]
        ],
        "professor": [
            (
                f"P{code}",
                "Pat",
                "Doe",
                None,
                "0000000000",
                2001,
                rng.choice([2023, 2030, 2030]),
                code,
            )
            for code in dept_codes
        ],
        "course_offers": [
            make_offering(course_id, *term)
            for course_id in course_credits
            for term in terms
            if rng.random() < 0.35
        ],
        "valid_entry": [
            (*cohort, rng.choice([5, 5, 5, 4, 7]))
            for cohort in [*cohorts[1:], ("DDD", 2022)]
        ],
        "student_dept_change": [
            ("2020III001", "III", "AAA", student_ids[5]),
            (student_ids[18], "AAA", "BBB", "2020BBB009"),
            ("2020BBB009", "BBB", "AAA", "2020III001"),
            ("2019AAA001", "AAA", "BBB", "2019AAA001"),
        ],
    }
    return {
        name: [dict(zip(TABLES[name].columns, row)) for row in rows_by_table[name]]
        for name in TABLES
    }


class _RequestGenerator:
    """Generates random requests. Each op has a method that returns the feed name and request fields."""

    def __init__(self, rng, tables):
        self.rng = rng
        self.stored = Registrar(tables)
        self.current = Registrar(tables)

    def _state(self):
        return self.rng.choice([self.stored, self.current, self.current])

    def _pick(self, keys):
        return self.rng.choice(sorted(keys, key=repr))

    def _corrupt(self, fields):
        if self.rng.random() > 0.15:
            return fields
        name = self._pick(name for name in fields if fields[name] is not None)
        value = fields[name]
        if isinstance(value, str):
            corrupted_values = [
                None,
                "",
                value + " ",
                value.swapcase(),
                value * 21,
                "x" + value[1:],
            ]
            return fields | {name: self.rng.choice(corrupted_values)}
        return fields | {
            name: self.rng.choice([None, Decimal("10.5") if name == "grade" else -3])
        }

    def _new_row(self):
        state, rng = self._state(), self.rng
        offering_key = rng.choice(
            [self._pick(state.offerings), (self._pick(state.courses), SESSIONS[0], 1)]
        )
        hot_student_ids = sorted(state.students)[8:10]
        return make_enrollment(
            self._pick(rng.choice([hot_student_ids, state.students, state.students])),
            *offering_key,
            rng.choice(GRADES),
        )

    def _old_row(self):
        return dict(self.rng.choice(self._state().enrollments()))

    def _change(self, old_row=None, new_row=None):
        old_row, new_row = (
            self._corrupt(row) if row and self.rng.random() > 0.02 else None
            for row in (old_row, new_row)
        )
        return "enrollment_requests", change(None, None, old_row, new_row)

    def insert(self):
        return self._change(
            self.rng.choice([None] * 9 + [self._old_row()]), self._new_row()
        )

    def update(self):
        old_row = self._old_row()
        new_values = self._new_row()
        return self._change(
            old_row,
            old_row
            | {
                name: new_values[name]
                for name in self.rng.sample(sorted(new_values), 2)
            },
        )

    def delete(self):
        return self._change(
            self._old_row(), self.rng.choice([None] * 9 + [self._new_row()])
        )

    def _student_request(self, **fields):
        null_fields = dict.fromkeys(
            [
                *TABLES["student"].columns,
                "old_student_id",
                "new_student_id",
                "new_dept_id",
            ]
        )
        return "student_requests", null_fields | self._corrupt(fields)

    def register(self):
        state, rng = self._state(), self.rng
        code, year = self._pick(state.cohorts)
        serial = state.cohorts[code, year]["seq_number"] + rng.choice(
            [0, 0, 0, 0, 1, -1]
        )
        student_id = f"{year}{rng.choice([code] * 15 + ['BBB'])}{serial:03}"
        email = f"{student_id}@{code}.example.edu"
        return self._student_request(
            student_id=student_id,
            first_name=rng.choice(["Sam"] * 12 + [None]),
            contact_number=f"{rng.randrange(34, 70):010}",
            email_id=rng.choice(
                [email] * 6 + [None, email.replace("@", "x@"), "nobody"]
            ),
            tot_credits=rng.choice([0, 0, 0, 4, 59, -1]),
            dept_id=code,
        )

    def transfer(self):
        state, rng = self._state(), self.rng
        old_id = self._pick(state.students)
        candidate_dept_id = self._pick(sorted(state.departments)[:3])
        dept_id = rng.choice(
            [state.students[old_id]["dept_id"], candidate_dept_id, "BBB", "nil"]
        )
        generated_id = f"2022BBB{rng.randrange(5, 25):03}"
        new_id = rng.choice(
            [
                generated_id,
                generated_id,
                generated_id,
                old_id,
                self._pick(self.stored.students),
            ]
        )
        return self._student_request(
            old_student_id=old_id, new_student_id=new_id, new_dept_id=dept_id
        )

    def _catalog_request(self, **fields):
        null_fields = dict.fromkeys(
            [*TABLES["course_offers"].columns, "dept_id", "new_dept_id"]
        )
        return "catalog_requests", null_fields | self._corrupt(fields)

    def schedule(self):
        state, rng = self._state(), self.rng
        generated_key = (
            self._pick(state.courses),
            rng.choice([*SESSIONS, "2024-2025"]),
            rng.choice([1, 2]),
        )
        course_id, session, semester = rng.choice(
            [generated_key, generated_key, self._pick(self.stored.offerings)]
        )
        likely_professor_ids = [
            f"P{course_id[:3]}",
            f"P{rng.choice(DEPTS_WITH_STUDENTS)}",
        ]
        professor_id = rng.choice(
            likely_professor_ids * 8 + [self._pick(state.professors)]
        )
        return self._catalog_request(
            course_id=course_id,
            session=session,
            semester=semester,
            professor_id=professor_id,
            capacity=2,
            enrollments=0,
        )

    def cancel(self):
        course_id, session, semester = self._pick(self._state().offerings)
        return self._catalog_request(
            course_id=course_id, session=session, semester=semester
        )

    def rename(self):
        new_code = self._pick(
            self.rng.choice([UNUSED_DEPT_CODES, self.stored.departments])
        )
        return self._catalog_request(
            dept_id=self._pick(self._state().departments), new_dept_id=new_code
        )

    def close(self):
        return self._catalog_request(dept_id=self._pick(self._state().departments))


def _generate_extract(rng, tables):
    """Serialize the stored rows as extract lines, injecting duplicates, malformed lines and edge-case values."""
    lines = []
    for name, rows in tables.items():
        for row in rows:
            cells = [None if value is None else str(value) for value in row.values()]
            lines += [(name, cells)] * rng.choice([0] + [1] * 12 + [2])
            for _ in range(rng.choice([0, 0, 1, 2])):
                cell_index = rng.randrange(len(cells))
                corrupted_cell = rng.choice(
                    [rng.choice(EDGE_CASE_CELLS)] * 3
                    + [f"{cells[cell_index]}{' ' * rng.choice([1, 120])}"]
                )
                lines.append(
                    (
                        name,
                        [*cells[:cell_index], corrupted_cell, *cells[cell_index + 1 :]],
                    )
                )
    lines += [
        (None, ["AAA", "x"]),
        ("Department", ["AAA", "x"]),
        ("department", None),
        ("department", []),
        ("student", ["x"]),
        ("professor", [None, "Pat", "Doe", None, "1", " 2020", "+2019", "AAA"]),
        ("courses", ["BBB109", "y", "", "0", "AAA"]),
    ]
    rng.shuffle(lines)
    return [(3 * index, name, cells) for index, (name, cells) in enumerate(lines)]
