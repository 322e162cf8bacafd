"""Identity resolution: group the student ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rollbook.functions.rules import ROW
from rollbook.plans.graphs import connected_components
from rollbook.plans.joins import lookup
from rollbook.records import Records


def resolve_id_lineage(records: Records) -> DataFrame:
    """Map every id in the transfer log to a person, following transfers transitively.

    ``person_key`` is the person's smallest id. ``current_student_id`` is their smallest id still in use.
    """
    edges = records.student_dept_change.select("old_student_id", "new_student_id")
    components = connected_components(edges).toDF("student_id", "person_key")
    active_ids = records.student.select("student_id", ROW.student_id.alias("in_use"))
    people = (
        components.join(active_ids, "student_id", "left")
        .groupBy("person_key")
        .agg(count("*").alias("id_count"), F.min("in_use").alias("current_student_id"))
    )
    return lookup(components, people, "person_key").select(
        "student_id", "person_key", "id_count", "current_student_id"
    )
