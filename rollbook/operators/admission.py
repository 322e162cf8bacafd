"""The rules for enrolling, amending and dropping, applied as if to one request at a time.

Two things tie requests together. A student's requests share that student's courses and credits,
which a ledger tracks. An offering's requests share its seats, which a running count hands out.
Each depends on the other, since a student's refusal leaves a seat free and a full course leaves
the student room, so the two are applied in turn until they agree. After the first pass only the
students whose seats changed are replayed. An insert that is malformed, or whose offering was full
to begin with, is refused whatever the others do and takes part in no pass. In a large batch,
a later pass neither shuffles nor rewrites the requests of the other students.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from rollbook.functions.numbers import MAX_INTEGER, coalesce_zero, whole
from rollbook.functions.rules import ROW, RowLike, first_match, is_true, with_verdict
from rollbook.operators import holdings
from rollbook.plans.chains import with_inherited_state
from rollbook.plans.iteration import (
    Step,
    compose_steps,
    iterate_to_fixpoint,
    iterate_to_fixpoint_incremental,
)
from rollbook.plans.ledger import Ledger, Posting
from rollbook.plans.ordering import Queues
from rollbook.plans.scratch import materialize
from rollbook.plans.sieve import Sieve
from rollbook.plans.sizing import is_large
from rollbook.policy import Policy
from rollbook.schema import DELETE, INSERT, UPDATE

ALL_KINDS = (INSERT, UPDATE, DELETE)
# The drops that one cancellation or closure implies all have its ``seq``.
_REQUEST_KEY_COLUMNS = ["seq", "student_id", "old_course_id"]


def first_year_rule(case: RowLike, policy: Policy) -> list[tuple[Column, str]]:
    """When and why a row with ``year_findings`` and ``credits`` fails the first-year rule."""
    first_year_course = whole(case.credits) == policy.first_year_credits
    return [
        (case.bad_year, "malformed"),
        (first_year_course & case.other_year, "first_year_only"),
    ]


def exceeds_total_cap(total: Column, credits: Column, policy: Policy) -> Column:
    """Whether a course does not fit on top of a student's credit counter."""
    return total + whole(credits) > policy.max_total_credits


def exceeds_term_cap(held: Column, credits: Column, policy: Policy) -> Column:
    """Whether a course does not fit on top of the exact credits ``held`` in its term."""
    load = whole(held + credits)
    if policy.term_cap_counts_new_twice:
        load += whole(credits)
    return load > policy.max_term_credits


@dataclass(frozen=True)
class AdmissionRules:
    """The rules of a policy for some ``kinds`` of request; any other kind is an ``unknown_op``."""

    policy: Policy
    kinds: tuple[str, ...] = ALL_KINDS

    def decide(self, cases: DataFrame) -> DataFrame:
        """Cases with their verdicts, and for accepted ones the ``tot_credits`` that they leave."""
        students = _student_ledger(self)
        cases = students.open(cases)
        if self.kinds == (DELETE,):
            cases = students.replayer(cases)(cases)
        else:
            closed = is_true(ROW.free_seats <= 0)
            hopeless = is_true(
                (ROW.op == INSERT) & (closed | (ROW.fault == "malformed"))
            )
            refused = cases.where(hopeless).withColumn("full", closed)
            cases = cases.where(~hopeless)
            settler = self._settle_changes if is_large(cases) else self._settle
            leap = self._follow_chains if UPDATE in self.kinds else None
            cases = settler(cases, students, leap).unionByName(refused)
        verdicts = with_verdict(cases, self.reason(ROW, ROW.full), self.policy)
        return verdicts.withColumn(
            "tot_credits", when(ROW.accepted, _total_after_request(ROW)).cast("int")
        )

    def reason(self, case: RowLike, full: Column) -> Column:
        """The first rule that a request breaks, given its student's standing just before it."""
        policy, student = self.policy, case.student
        keeps_key = case.giver_id.isNull() & case.course_id.eqNullSafe(
            case.old_course_id
        )
        constraints = [
            (case.fault.isNotNull(), case.fault),
            (student.holds_new & ~keeps_key, "duplicate_key"),
            (case.stored_total.isNull() | case.credits.isNull(), "foreign_key"),
        ]
        old_term = when(case.giver_id.isNull(), student.old_term).otherwise(case.giver)
        not_found = (old_term.isNull() | (old_term != case.only_term), "not_found")
        negative_total = (_adjusted_total(case) < 0, "negative_total")
        overflow = (_total_after_request(case) > MAX_INTEGER, "overflow")
        rules = {
            INSERT: [
                (case.fault == "malformed", "malformed"),
                (full, "course_full"),
                (student.term_courses >= policy.max_term_courses, "term_courses"),
                (
                    exceeds_total_cap(student.total, case.credits, policy),
                    "total_credits",
                ),
                *first_year_rule(case, policy),
                *constraints,
                (
                    exceeds_term_cap(student.term_credits, case.credits, policy),
                    "term_credits",
                ),
                overflow,
            ],
            UPDATE: [not_found, *constraints, negative_total, overflow],
            DELETE: [not_found, negative_total],
        }
        by_kind = ((case.op == kind, first_match(*rules[kind])) for kind in self.kinds)
        return first_match(*by_kind).otherwise("unknown_op")

    def _settle(
        self, cases: DataFrame, students: Ledger, leap: Step | None
    ) -> DataFrame:
        """Take all cases through every pass, which needs the fewest jobs."""
        steps = [students.replayer(cases, only=ROW.unsettled)]
        steps += [self._seater(cases)] if INSERT in self.kinds else []
        # Students hear of each other only through seats and through moves between them.
        shared = struct("full", _move().alias("move"))
        matters = ROW.giver_id.isNotNull() | _is_eligible_for_seat(self)
        return iterate_to_fixpoint(
            cases, compose_steps(*steps), shared, where=matters, leap=leap
        )

    def _settle_changes(
        self, cases: DataFrame, students: Ledger, leap: Step | None
    ) -> DataFrame:
        """Replay every student once, and then only those whom a seat or a move has changed.

        Seats are counted in the offerings with more requests than seats, whenever their ``claims`` change.
        """
        demand = cases.groupBy(_offering_key().alias("offering")).agg(
            (count("*") > F.min("free_seats")).alias("excess")
        )
        contested = Sieve.of(demand.where("excess"), ROW.offering).flag(
            cases, "contested", _offering_key()
        )
        queue = when(ROW.contested, _offering_key())
        claims = when(ROW.contested, _is_eligible_for_seat(self))
        revise = students.reviser(cases, rarely_shared=True)

        def replay(rows: DataFrame, accounts: Sieve | None) -> DataFrame:
            rows = revise(rows.withColumn("_move", _move()), accounts)
            unsettled = ~claims.eqNullSafe(ROW.claims) | ~_move().eqNullSafe(
                ROW["_move"]
            )
            return rows.withColumns({"claims": claims, "unsettled": unsettled}).drop(
                "_move"
            )

        guess = {
            "full": is_true(ROW.full & ROW.contested),
            "claims": lit(None).cast("boolean"),
        }
        first = replay(contested.withColumns(guess), None)
        first = materialize(first.withColumn("_id", monotonically_increasing_id()))
        queues = Queues.measure(
            first.select("seq", queue.alias("queue")), ROW.queue, "_id"
        )

        def revision(rows: DataFrame, news: DataFrame) -> tuple[DataFrame, DataFrame]:
            queued = Sieve.of(news, queue).keep(rows.where("contested"), queue)
            queued = queued.select(
                "seq",
                "_id",
                "student_id",
                queue.alias("queue"),
                "claims",
                "free_seats",
                "full",
            )
            flips = queues.count_earlier(queued, "seated", ROW.claims).where(
                "full != (seated >= free_seats)"
            )
            flips = materialize(
                flips.select("_id", "student_id", (~ROW.full).alias("_full"))
            )
            moves = news.where(ROW.giver_id.isNotNull()).select(
                explode(array("student_id", "giver_id"))
            )
            accounts = Sieve.of(
                flips.select("student_id").union(moves), ROW.student_id
            ).stored()
            involved, others = accounts.split(rows, *students.accounts)
            reseated = involved.join(flips.drop("student_id"), "_id", "left")
            return (
                replay(
                    reseated.withColumn("full", coalesce("_full", "full")).drop(
                        "_full"
                    ),
                    accounts,
                ),
                others,
            )

        return iterate_to_fixpoint_incremental(first, [revision], leap).select(
            cases.columns
        )

    def _follow_chains(self, cases: DataFrame) -> DataFrame:
        """Guess that a move between students finds the enrollment which the last request for it has stored."""
        reason = self.reason(ROW, ROW.full)
        source = when(
            ROW.op == UPDATE, array(coalesce("giver_id", "student_id"), "old_course_id")
        )
        storable = (
            ROW.fault.isNull() & ROW.stored_total.isNotNull() & ROW.credits.isNotNull()
        )
        target = when(storable, array("student_id", "course_id"))
        legacy = struct(
            "term", when(ROW.previous.isNull(), reason.isNull()).alias("stored")
        )
        giver = when(ROW.inherited.stored, ROW.inherited.term)
        chained = ROW.giver_id.isNotNull() & ROW.previous.isNotNull()
        revised = chained & (ROW.unsettled | ~giver.eqNullSafe(ROW.giver))
        guesses = {
            "giver": when(revised, giver).otherwise(ROW.giver),
            "student": ROW.student.withField(
                "holds_new", ROW.student.holds_new & ~revised
            ),
            "unsettled": ROW.unsettled | revised,
        }
        return (
            with_inherited_state(cases, source, target, reason, legacy)
            .withColumns(guesses)
            .select(cases.columns)
        )

    def _seater(self, cases: DataFrame) -> Step:
        """A step that marks as ``full`` the inserts that come after an offering's last seat went."""
        queues = Queues.measure(cases, _offering_key(), *_REQUEST_KEY_COLUMNS)
        full = is_true((ROW.op == INSERT) & (ROW.seated >= ROW.free_seats))

        def step(rows: DataFrame) -> DataFrame:
            return (
                queues.count_earlier(rows, "seated", _is_eligible_for_seat(self))
                .withColumn("full", full)
                .drop("seated")
            )

        return step


def _offering_key() -> Column:
    """The seats that a request competes for; null if it needs none or there is no limit."""
    return when(
        (ROW.op == INSERT) & (ROW.free_seats > 0),
        struct("course_id", "term", "seats_since"),
    )


def _move() -> Column:
    """What a move between two students has read from both; null for any other request."""
    return when(ROW.giver_id.isNotNull(), struct("student", "giver"))


def _adjusted_total(case: RowLike) -> Column:
    return (
        case.student.total
        + coalesce_zero(whole(case.credits))
        - coalesce_zero(whole(case.old_credits))
    )


def _total_after_request(case: RowLike) -> Column:
    """An insert recounts the total from exact credits; the other kinds adjust the counter."""
    recount = whole(case.student.exact_credits + case.credits)
    return when(case.op == INSERT, recount).otherwise(_adjusted_total(case))


@cache
def _is_eligible_for_seat(admission: AdmissionRules) -> Column:
    return admission.reason(ROW, lit(False)).isNull()


@cache
def _student_ledger(admission: AdmissionRules) -> Ledger:
    """Each student's holdings. An update that changes the student also posts to the giver."""

    def post(balance: Column, case: RowLike) -> Column:
        own_old_term = when(case.giver_id.isNull(), case.student.old_term)
        moves = [
            holdings.CourseChange(
                1, case.course_id, case.credits, case.term, case.stored_term
            )
        ]
        if admission.kinds == (INSERT,):
            return holdings.after(balance, _total_after_request(case), *moves)
        # A regrade keeps the very same balance, so that pages full of them settle at once.
        regrade = (case.course_id == case.old_course_id) & (case.term == own_old_term)
        moves.insert(
            0,
            holdings.CourseChange(
                -1,
                case.old_course_id,
                case.old_credits,
                own_old_term,
                case.old_stored_term,
            ),
        )
        return when(regrade, balance).otherwise(
            holdings.after(balance, _total_after_request(case), *moves)
        )

    def give_up(balance: Column, case: RowLike) -> Column:
        move = holdings.CourseChange(
            -1, case.old_course_id, case.old_credits, case.giver, case.old_stored_term
        )
        return holdings.after(balance, balance.total, move)

    postings = [Posting("student", ROW.student_id, holdings.standing, post)]
    if UPDATE in admission.kinds:
        postings.append(Posting("giver", ROW.giver_id, holdings.old_term, give_up))
    return Ledger(
        holdings.initial_balance(),
        lambda case: admission.reason(case, case.full).isNull(),
        *postings,
        identity=_REQUEST_KEY_COLUMNS,
    )
