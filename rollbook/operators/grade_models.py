"""Additive grade models: global mean plus a student effect (``strength``) plus a course effect (``ease``)."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit

from rollbook.functions.identifiers import parse_year
from rollbook.functions.numbers import mean, coalesce_zero
from rollbook.functions.rules import ROW
from rollbook.operators.classmates import echoes
from rollbook.plans.iteration import Step, iterate_until
from rollbook.plans.joins import lookup
from rollbook.plans.scratch import materialize
from rollbook.plans.sizing import with_hash_join_hint, repartition_by_keys
from rollbook.policy import DEFAULT_POLICY, Policy


def fit_course_difficulty(
    enrollments: DataFrame, penalty: float = 5.0, tolerance: float = 1e-6
) -> DataFrame:
    """Return each course's raw mean grade and the ``adjusted_grade`` expected of an average student.

    Student and course effects are fitted jointly by ridge regression, with ``penalty`` as the L2
    regularization weight. Every adjusted grade is within ``tolerance`` of the exact solution.
    """
    global_mean = _overall_mean(enrollments)
    solver = _CourseEffectSolver(enrollments, global_mean, penalty, tolerance)
    courses = solver.start()
    with echoes(enrollments, courses, penalty) as propagate_signals:
        fitted = iterate_until(
            courses, partial(solver.step, propagate_signals), solver.converged
        )
    return fitted.select(
        "course_id",
        "enrollments",
        "average_grade",
        (global_mean + ROW.ease).alias("adjusted_grade"),
    )


def forecast_grades(
    enrollments: DataFrame,
    from_year: int,
    penalty: float = 1.0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict grades for sessions from ``from_year`` onwards, training only on earlier sessions.

    Course effects are fitted first, then student effects on the residuals. Both are shrunk towards
    zero as if ``penalty`` average grades had been added, and are zero for unseen students and courses.
    """
    training_df = enrollments.where(parse_year(ROW.session) < from_year)
    target_df = enrollments.where(parse_year(ROW.session) >= from_year).select(
        "student_id", "course_id"
    )
    global_mean = _overall_mean(training_df, default=float(policy.pass_grade))

    def fit_effects(
        df: DataFrame, group_key: str, residual: Column, output_column: str
    ) -> DataFrame:
        # Decimal sums do not depend on row order, which keeps forecasts reproducible.
        residual_sum = F.sum(residual.cast("decimal(18,12)")).cast("double")
        return df.groupBy(group_key).agg(
            (residual_sum / (count("*") + penalty)).alias(output_column)
        )

    def join_effects_and_repartition(df: DataFrame) -> DataFrame:
        return repartition_by_keys(
            lookup(df, course_effects, "course_id"), "student_id"
        )

    course_effects = with_hash_join_hint(
        materialize(
            fit_effects(training_df, "course_id", ROW.grade - global_mean, "ease")
        )
    )
    student_effects = fit_effects(
        join_effects_and_repartition(training_df),
        "student_id",
        ROW.grade - global_mean - ROW.ease,
        "strength",
    )
    predicted_grade = greatest(
        lit(0.0),
        least(
            lit(10.0), global_mean + coalesce_zero("ease") + coalesce_zero("strength")
        ),
    )
    return (
        join_effects_and_repartition(target_df)
        .join(student_effects, "student_id", "left")
        .select(
            "student_id",
            "course_id",
            predicted_grade.alias("predicted_grade"),
            (predicted_grade < float(policy.pass_grade)).alias("at_risk"),
        )
    )


def _overall_mean(enrollments: DataFrame, default: float = 0.0) -> float:
    return enrollments.agg(coalesce(mean("grade"), lit(default))).first()[0]


class _CourseEffectSolver:
    """Preconditioned conjugate gradient solver for the course effects, with the student effects eliminated.

    The vectors are columns of a DataFrame with one row per course, and only scalar aggregates are
    collected to the driver. The Chronopoulos-Gear variant needs one matrix-vector product over the
    enrollments and one aggregation per iteration.
    """

    def __init__(
        self,
        enrollments: DataFrame,
        global_mean: float,
        penalty: float,
        tolerance: float,
    ):
        self._enrollments = enrollments.select("student_id", "course_id", "grade")
        self._overall = global_mean
        self._penalty = penalty
        self._tolerance = tolerance
        self._stride = self._momentum = self._energy = 0.0
        self._diagonal = ROW.enrollments + penalty
        self._correction = ROW.residual / self._diagonal

    def start(self) -> DataFrame:
        """Return the initial state, with zero course effects. Residuals within ``margin`` * x bound the error by x."""
        centered_grade = ROW.grade - self._overall
        weight = 1 / (count("*") + self._penalty)
        students = self._enrollments.groupBy("student_id").agg(
            (F.sum(centered_grade) * weight).alias("strength"), weight.alias("weight")
        )
        courses = (
            lookup(self._enrollments, students, "student_id")
            .groupBy("course_id")
            .agg(
                count("*").alias("enrollments"),
                mean("grade").alias("average_grade"),
                F.sum(centered_grade - ROW.strength).alias("residual"),
                (self._penalty * (1 + F.sum("weight"))).alias("margin"),
            )
        )
        return materialize(
            courses.withColumns(
                dict.fromkeys(["ease", "direction", "image", "product"], lit(0.0))
            )
        )

    def _advance(self, courses: DataFrame) -> DataFrame:
        """Update the course effects and residuals along the next conjugate direction."""
        return courses.withColumns(
            {
                "direction": self._correction + self._momentum * ROW.direction,
                "image": ROW.product + self._momentum * ROW.image,
            }
        ).withColumns(
            {
                "ease": ROW.ease + self._stride * ROW.direction,
                "residual": ROW.residual - self._stride * ROW.image,
            }
        )

    def step(self, propagate_signals: Step, courses: DataFrame) -> DataFrame:
        """Update the solution, then multiply the preconditioned residual by the system matrix."""
        courses = propagate_signals(
            self._advance(courses)
            .withColumn("signal", self._correction)
            .drop("product")
        )
        return courses.withColumn("product", ROW.residual - ROW.echo).drop("echo")

    def converged(self, courses: DataFrame) -> bool:
        """Return whether the course effects are within tolerance; if not, update the coefficients for the next step."""
        residual_dot, curvature, error_bound = courses.agg(
            F.sum(ROW.residual * self._correction),
            F.sum(ROW.product * self._correction),
            coalesce_zero(F.max(F.abs("residual") / ROW.margin)),
        ).first()
        if error_bound <= self._tolerance:
            return True
        if self._energy:
            self._momentum = residual_dot / self._energy
            curvature -= self._momentum * residual_dot / self._stride
        self._stride, self._energy = residual_dot / curvature, residual_dot
        return False
