"""Limits used to validate requests, and the rejection messages shown to applicants."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """An institution's admission limits, with default values. Every job takes a policy."""

    email_suffix: str = ".example.edu"
    """The suffix after the department code in a student's email domain."""
    transfer_min_year: int = 2022
    """The earliest entry year eligible for a department transfer."""
    transfer_grade_above: Decimal = Decimal("8.5")
    """A department transfer requires a mean grade strictly above this value."""
    max_term_courses: int = 5
    """Maximum courses per student in one term."""
    max_total_credits: int = 60
    """Maximum credits per student across all terms."""
    first_year_credits: int = 5
    """Courses worth exactly this many credits are available only in a student's entry year."""
    pass_grade: Decimal = Decimal("5")
    """The lowest grade that earns credits."""
    max_term_credits: int = 26
    """Maximum credits per student in one term."""
    term_cap_counts_new_twice: bool = True
    """Whether the term cap counts the requested course a second time, as headroom."""
    max_session_offerings: int = 4
    """Maximum offerings that a professor may teach in one session."""

    @property
    def messages(self) -> dict[str, str]:
        """Applicant-facing messages by rejection reason. Not every reason has one."""
        return {
            "unknown_cohort": "invalid",
            "dept_mismatch": "invalid",
            "wrong_serial": "invalid",
            "bad_email": "invalid",
            "already_transferred": "Department can be changed only once",
            "entry_year": f"Entry year must be >= {self.transfer_min_year}",
            "low_grade": "Low Grade",
            "course_full": "course is full",
            "term_courses": "invalid",
            "total_credits": "invalid",
            "first_year_only": "invalid",
            "term_credits": "invalid",
            "unknown_course": "invalid",
            "unknown_professor": "invalid",
            "teaching_load": "invalid",
            "resigned": "invalid",
            "has_students": "Department has students",
        }


DEFAULT_POLICY = Policy()
