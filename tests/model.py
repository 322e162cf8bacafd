"""Brute-force reference implementation that processes requests sequentially on plain dicts.

It shares no code with the library and serves as the test oracle for the distributed jobs.
"""

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from rollbook.policy import DEFAULT_POLICY

ENROLLMENT_COLUMNS = ("student_id", "course_id", "session", "semester", "grade")
OFFERING_COLUMNS = (
    "course_id",
    "session",
    "semester",
    "professor_id",
    "capacity",
    "enrollments",
)
STUDENT_WIDTHS = {
    "student_id": 11,
    "first_name": 40,
    "last_name": 40,
    "address": 100,
    "contact_number": 10,
    "email_id": 50,
    "dept_id": 3,
}
PADDED_COLUMNS = {
    "student_id",
    "course_id",
    "dept_id",
    "contact_number",
    "old_student_id",
    "new_student_id",
    "new_dept_id",
}
# User-facing error messages, keyed by rejection reason.
MESSAGES = {
    **dict.fromkeys(
        ["unknown_cohort", "dept_mismatch", "wrong_serial", "bad_email"], "invalid"
    ),
    **dict.fromkeys(
        ["term_courses", "total_credits", "first_year_only", "term_credits"], "invalid"
    ),
    **dict.fromkeys(
        ["unknown_course", "unknown_professor", "teaching_load", "resigned"], "invalid"
    ),
    "already_transferred": "Department can be changed only once",
    "entry_year": "Entry year must be >= {year}",
    "low_grade": "Low Grade",
    "course_full": "course is full",
    "has_students": "Department has students",
}


class RequestRejectedError(Exception):
    pass


def reject_if(condition, reason):
    if condition:
        raise RequestRejectedError(reason)


def integer(text):
    if (
        text is not None
        and re.fullmatch(r" *[+-]?[0-9]+ *", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    return None


def parse_year(text):
    return None if text is None else integer(text[:4])


def bad_year(text):
    return text is not None and parse_year(text) is None


def round_credits(credits):
    return int(Decimal(credits).quantize(Decimal(1), ROUND_HALF_UP))


def exceeds_width(text, width):
    return text is not None and len(text) > width


def strip_row_padding(row):
    return {
        k: v.rstrip(" ") if k in PADDED_COLUMNS and v is not None else v
        for k, v in row.items()
    }


def enrollment_row(struct):
    return strip_row_padding(struct or dict.fromkeys(ENROLLMENT_COLUMNS))


def offering_key(row):
    return row["course_id"], row["session"], row["semester"]


def term(row):
    return row["session"], row["semester"]


def enrollment_too_wide(row):
    return (
        exceeds_width(row["student_id"], 11)
        or exceeds_width(row["course_id"], 6)
        or exceeds_width(row["session"], 9)
    )


def get_enrollment_error(row):
    if enrollment_too_wide(row):
        return "malformed"
    if None in row.values():
        return "not_null"
    if row["semester"] not in (1, 2) or not 0 <= row["grade"] <= 10:
        return "check"
    return None


def normalize_requests(requests, *ops):
    """Filter requests by ``ops`` if given, deduplicate and sort them by ``seq``, and strip trailing padding."""
    requests_by_seq = {r["seq"]: r for r in requests if not ops or r["op"] in ops}
    return [strip_row_padding(requests_by_seq[seq]) for seq in sorted(requests_by_seq)]


class Registrar:
    def __init__(self, tables, policy=DEFAULT_POLICY):
        self.policy = policy
        self.departments = {r["dept_id"]: dict(r) for r in tables["department"]}
        self.students = {r["student_id"]: dict(r) for r in tables["student"]}
        self.courses = {r["course_id"]: dict(r) for r in tables["courses"]}
        self.professors = {r["professor_id"]: dict(r) for r in tables["professor"]}
        self.offerings = {offering_key(r): dict(r) for r in tables["course_offers"]}
        self.cohorts = {
            (r["dept_id"], r["entry_year"]): dict(r) for r in tables["valid_entry"]
        }
        self.log = [dict(r) for r in tables["student_dept_change"]]
        self.held = defaultdict(dict)
        for row in tables["student_courses"]:
            self.held[row["student_id"]][row["course_id"]] = dict(row)
        self.phones = {r["contact_number"] for r in tables["student"]}
        self.emails = Counter(r["email_id"] for r in tables["student"])
        self.stored_ids = {student_id: student_id for student_id in self.students}

    def tables(self):
        return {
            "department": list(self.departments.values()),
            "student": list(self.students.values()),
            "courses": list(self.courses.values()),
            "student_courses": self.enrollments(),
            "professor": list(self.professors.values()),
            "course_offers": list(self.offerings.values()),
            "valid_entry": list(self.cohorts.values()),
            "student_dept_change": self.log,
        }

    def enrollments(self):
        return [row for courses in self.held.values() for row in courses.values()]

    def run(self, requests, *ops):
        """Process the requests matching ``ops`` (all by default) and return their verdicts."""
        return [self.decide(request) for request in normalize_requests(requests, *ops)]

    def decide(self, request):
        if "new_row" in request:
            handlers = {
                "INSERT": self.insert,
                "UPDATE": self.update,
                "DELETE": self.delete,
            }
        elif "old_student_id" in request:
            handlers = {"REGISTER": self.register, "TRANSFER": self.transfer}
        else:
            handlers = {
                "SCHEDULE": self.schedule,
                "CANCEL": self.cancel,
                "RENAME": self.rename,
                "CLOSE": self.close,
            }
        verdict = {"seq": request["seq"], "op": request["op"], "reason": None}
        try:
            reject_if(request["op"] not in handlers, "unknown_op")
            verdict |= handlers[request["op"]](request) or {}
        except RequestRejectedError as rejection:
            verdict["reason"] = str(rejection)
        return verdict | {
            "accepted": not verdict["reason"],
            "message": self.message(verdict["reason"]),
        }

    def message(self, reason):
        return (
            MESSAGES[reason].format(year=self.policy.transfer_min_year)
            if reason in MESSAGES
            else None
        )

    def credits(self, course_id):
        return (
            self.courses[course_id]["credits"]
            if course_id in self.courses
            else Decimal(0)
        )

    def insert(self, request):
        row = enrollment_row(request["new_row"])
        policy = self.policy
        student = self.students.get(row["student_id"])
        course_exists = row["course_id"] in self.courses
        enrolled_courses = self.held[row["student_id"]]
        credits = self.credits(row["course_id"])
        offering = self.offerings.get(offering_key(row), {})
        enrollment_count = offering.get("enrollments")
        capacity = offering.get("capacity")
        term_course_ids = [
            course_id
            for course_id, existing in enrolled_courses.items()
            if term(existing) == term(row)
        ]
        years = {parse_year(row["student_id"]), parse_year(row["session"])}

        reject_if(enrollment_too_wide(row), "malformed")
        reject_if(
            None not in (enrollment_count, capacity) and enrollment_count >= capacity,
            "course_full",
        )
        reject_if(len(term_course_ids) >= policy.max_term_courses, "term_courses")
        if student and course_exists:
            reject_if(
                student["tot_credits"] + round_credits(credits)
                > policy.max_total_credits,
                "total_credits",
            )
        reject_if(bad_year(row["student_id"]) or bad_year(row["session"]), "malformed")
        reject_if(
            round_credits(credits) == policy.first_year_credits
            and len(years - {None}) == 2,
            "first_year_only",
        )
        reject_if(get_enrollment_error(row), get_enrollment_error(row))
        reject_if(row["course_id"] in enrolled_courses, "duplicate_key")
        reject_if(not student or not course_exists, "foreign_key")
        term_credits = round_credits(sum(map(self.credits, term_course_ids)) + credits)
        reject_if(
            term_credits + round_credits(credits) * policy.term_cap_counts_new_twice
            > policy.max_term_credits,
            "term_credits",
        )

        enrolled_courses[row["course_id"]] = row
        if enrollment_count is not None:
            offering["enrollments"] += 1
        student["tot_credits"] = round_credits(sum(map(self.credits, enrolled_courses)))
        return {"tot_credits": student["tot_credits"]}

    def update(self, request):
        old = enrollment_row(request["old_row"])
        new = enrollment_row(request["new_row"])
        key_changed = (old["student_id"], old["course_id"]) != (
            new["student_id"],
            new["course_id"],
        )
        reject_if(old["course_id"] not in self.held[old["student_id"]], "not_found")
        reject_if(get_enrollment_error(new), get_enrollment_error(new))
        reject_if(
            key_changed and new["course_id"] in self.held[new["student_id"]],
            "duplicate_key",
        )
        reject_if(
            new["student_id"] not in self.students
            or new["course_id"] not in self.courses,
            "foreign_key",
        )
        student = self.students[new["student_id"]]
        credit_delta = round_credits(self.credits(new["course_id"])) - round_credits(
            self.credits(old["course_id"])
        )
        reject_if(student["tot_credits"] + credit_delta < 0, "negative_total")

        del self.held[old["student_id"]][old["course_id"]]
        self.held[new["student_id"]][new["course_id"]] = new
        student["tot_credits"] += credit_delta
        return {"tot_credits": student["tot_credits"]}

    def delete(self, request):
        old = enrollment_row(request["old_row"])
        reject_if(old["course_id"] not in self.held[old["student_id"]], "not_found")
        self.refund([old])
        return {
            "tot_credits": self.students.get(old["student_id"], {}).get("tot_credits")
        }

    def refund(self, rows):
        refunds = Counter()
        for row in rows:
            refunds[row["student_id"]] += round_credits(self.credits(row["course_id"]))
        affected_students = [
            self.students[student_id]
            for student_id in refunds
            if student_id in self.students
        ]
        reject_if(
            any(s["tot_credits"] < refunds[s["student_id"]] for s in affected_students),
            "negative_total",
        )
        for student in affected_students:
            student["tot_credits"] -= refunds[student["student_id"]]
        for row in rows:
            del self.held[row["student_id"]][row["course_id"]]
        return {"enrollments_removed": len(rows), "credits_refunded": refunds.total()}

    def register(self, request):
        student_id = request["student_id"]
        email = request["email_id"]
        serial = integer(student_id and student_id[-3:])
        cohort = self.cohorts.get((request["dept_id"], parse_year(student_id)))
        reject_if(
            any(
                exceeds_width(request[name], width)
                for name, width in STUDENT_WIDTHS.items()
            ),
            "malformed",
        )
        reject_if(
            student_id is not None and None in (serial, parse_year(student_id)),
            "malformed",
        )
        reject_if(not cohort, "unknown_cohort")
        reject_if(student_id[4:7] != request["dept_id"], "dept_mismatch")
        reject_if(serial != cohort["seq_number"], "wrong_serial")
        if email is not None:
            domain = student_id[4:7] + self.policy.email_suffix
            reject_if(
                "@" not in email
                or email[:10] != student_id
                or email.partition("@")[2] != domain,
                "bad_email",
            )
        reject_if(
            None
            in (
                request["first_name"],
                request["contact_number"],
                request["tot_credits"],
            ),
            "not_null",
        )
        reject_if(request["tot_credits"] < 0, "check")
        reject_if(
            student_id in self.students or request["contact_number"] in self.phones,
            "duplicate_key",
        )
        reject_if(email is not None and self.emails[email], "duplicate_key")

        self.students[student_id] = {
            name: request[name] for name in (*STUDENT_WIDTHS, "tot_credits")
        }
        self.stored_ids[student_id] = None
        self.phones.add(request["contact_number"])
        self.emails[email] += 1
        cohort["seq_number"] += 1

    def transfer(self, request):
        old_id = request["old_student_id"]
        new_id = request["new_student_id"]
        new_dept = request["new_dept_id"]
        student = self.students.get(old_id)
        reject_if(not student, "not_found")
        reject_if(
            exceeds_width(new_id, 11)
            or exceeds_width(new_dept, 3)
            or bad_year(old_id)
            or bad_year(new_id),
            "malformed",
        )
        old_dept = student["dept_id"]
        email = student["email_id"]
        if old_dept != new_dept:
            grades = [row["grade"] for row in self.held[old_id].values()]
            already_transferred = any(
                old_id in (row["old_student_id"], row["new_student_id"])
                for row in self.log
            )
            reject_if(already_transferred, "already_transferred")
            reject_if(parse_year(old_id) < self.policy.transfer_min_year, "entry_year")
            reject_if(
                sum(grades) <= self.policy.transfer_grade_above * len(grades),
                "low_grade",
            )
            reject_if(None in (old_dept, new_dept), "not_null")
            reject_if(new_dept not in self.departments, "foreign_key")
        reject_if(new_id is None, "not_null")
        if old_dept != new_dept:
            email = f"{new_id}@{new_id[4:7]}{self.policy.email_suffix}"
        reject_if(new_id != old_id and new_id in self.students, "duplicate_key")
        reject_if(email != student["email_id"] and self.emails[email], "duplicate_key")

        self.emails[student["email_id"]] -= 1
        self.emails[email] += 1
        self.students[new_id] = self.students.pop(old_id)
        student.update(student_id=new_id, dept_id=new_dept, email_id=email)
        self.stored_ids[new_id] = self.stored_ids.pop(old_id)
        self.held[new_id] = {
            course_id: row | {"student_id": new_id}
            for course_id, row in self.held.pop(old_id, {}).items()
        }
        if old_dept != new_dept:
            self.log.append(
                {
                    "old_student_id": old_id,
                    "old_dept_id": old_dept,
                    "new_dept_id": new_dept,
                    "new_student_id": new_id,
                }
            )
            if cohort := self.cohorts.get((new_dept, parse_year(new_id))):
                cohort["seq_number"] += 1
        return {"old_dept_id": old_dept}

    def schedule(self, request):
        session = request["session"]
        professor = self.professors.get(request["professor_id"])
        too_wide = (
            exceeds_width(request["course_id"], 6)
            or exceeds_width(session, 9)
            or exceeds_width(request["professor_id"], 10)
        )
        reject_if(too_wide, "malformed")
        reject_if(request["course_id"] not in self.courses, "unknown_course")
        reject_if(not professor, "unknown_professor")
        professor_offerings = [
            o
            for o in self.offerings.values()
            if o["professor_id"] == request["professor_id"]
        ]
        teaching_load = sum(o["session"] == session for o in professor_offerings)
        reject_if(teaching_load >= self.policy.max_session_offerings, "teaching_load")
        reject_if(bad_year(session), "malformed")
        reject_if(
            session is not None and parse_year(session) >= professor["resign_year"],
            "resigned",
        )
        reject_if(None in (session, request["semester"]), "not_null")
        reject_if(request["semester"] not in (1, 2), "check")
        reject_if(offering_key(request) in self.offerings, "duplicate_key")
        self.offerings[offering_key(request)] = {
            name: request[name] for name in OFFERING_COLUMNS
        }

    def cancel(self, request):
        key = offering_key(request)
        reject_if(key not in self.offerings, "not_found")
        rows = [courses[key[0]] for courses in self.held.values() if key[0] in courses]
        metrics = self.refund([row for row in rows if offering_key(row) == key])
        del self.offerings[key]
        return metrics

    def rename(self, request):
        old_dept = request["dept_id"]
        new_dept = request["new_dept_id"]
        reject_if(old_dept not in self.departments, "not_found")
        reject_if(new_dept is None, "not_null")
        if old_dept == new_dept:
            return None
        reject_if(len(new_dept) != 3, "malformed")
        reject_if(
            new_dept in self.departments
            or any(course_id[:3] == new_dept for course_id in self.courses),
            "duplicate_key",
        )

        updated_counts = Counter()
        tables = self.tables()
        for name, rows in tables.items():
            for row in rows:
                updates = {
                    column: new_dept
                    for column in row
                    if column.endswith("dept_id") and row[column] == old_dept
                }
                if row.get("course_id", "")[:3] == old_dept:
                    updates["course_id"] = new_dept + row["course_id"][3:]
                row.update(updates)
                updated_counts[name] += bool(updates)
        stored_ids = self.stored_ids
        self.__init__(tables, self.policy)
        self.stored_ids = stored_ids
        return {
            "students": updated_counts["student"],
            "professors": updated_counts["professor"],
            "courses": updated_counts["courses"],
            "offerings": updated_counts["course_offers"],
            "enrollments": updated_counts["student_courses"],
        }

    def close(self, request):
        dept_id = request["dept_id"]
        professor_ids = {
            key for key, row in self.professors.items() if row["dept_id"] == dept_id
        }
        reject_if(dept_id not in self.departments, "not_found")
        reject_if(
            any(s["dept_id"] == dept_id for s in self.students.values()), "has_students"
        )
        reject_if(
            any(
                dept_id in (row["old_dept_id"], row["new_dept_id"]) for row in self.log
            ),
            "foreign_key",
        )
        teaches_elsewhere = (
            o["professor_id"] in professor_ids and o["course_id"][:3] != dept_id
            for o in self.offerings.values()
        )
        reject_if(any(teaches_elsewhere), "foreign_key")

        metrics = self.refund(
            [row for row in self.enrollments() if row["course_id"][:3] == dept_id]
        )
        del self.departments[dept_id]
        self.professors = {
            key: row for key, row in self.professors.items() if key not in professor_ids
        }
        self.cohorts = {
            key: row for key, row in self.cohorts.items() if key[0] != dept_id
        }
        self.courses = {
            key: row for key, row in self.courses.items() if key[:3] != dept_id
        }
        self.offerings = {
            key: row for key, row in self.offerings.items() if key[0][:3] != dept_id
        }
        return metrics
