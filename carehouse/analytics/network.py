"""Graph analytics on the network of doctors linked by shared patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, md5, struct, to_json, unhex, when

from carehouse.functions.conditions import any_null
from carehouse.model.operational import PATIENT_KEY, VISIT_KEY
from carehouse.operators.graphs import affiliation_communities, page_rank
from carehouse.operators.ordered import id_chunk, with_lag
from carehouse.operators.rows import drop_nulls
from carehouse.operators.skew import skew_join
from carehouse.sources.folders import materialize


def flow_rank(appointments: DataFrame) -> DataFrame:
    """Compute each doctor's patient `inflow` from other doctors and their PageRank `score`."""
    transitions = _doctor_transitions(
        drop_nulls(appointments, VISIT_KEY).filter("status = 'Completed'")
    )
    edges = materialize(
        transitions.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    doctors = edges.groupBy(col("target").alias("node")).agg(
        expr("sum(if(source <> target, weight, 0)) AS inflow")
    )
    scores = page_rank(doctors.select("node"), edges.filter("source <> target"))
    return doctors.join(scores, "node").withColumnRenamed("node", "doctor_name")


def care_teams(appointments: DataFrame) -> DataFrame:
    """Group doctors into informal teams using community detection on shared patients.

    Each shared patient links two doctors, regardless of visit order. High-degree nodes, such as a
    placeholder patient or a duty doctor seen by every patient, carry little weight. `team` is the
    name of the alphabetically first member. `cohesion` is the fraction of the doctor's links that
    stay within the team, or null if the doctor has no links.
    """
    # Salt incomplete patient keys with the doctor's name so that they never link two doctors.
    null_key_salt = when(any_null(PATIENT_KEY), col("doctorfullname"))
    memberships = drop_nulls(appointments, ["doctorfullname"]).select(
        col("doctorfullname").alias("node"),
        unhex(md5(to_json(struct(*PATIENT_KEY, null_key_salt)))).alias("group"),
    )
    members = affiliation_communities(materialize(memberships.distinct()))
    teams = members.groupBy("community").agg(
        F.min("node").alias("team"), count("*").alias("team_size")
    )
    return skew_join(members, teams, ["community"]).selectExpr(
        "node AS doctor_name", "team", "team_size", "cohesion"
    )


def _doctor_transitions(visits: DataFrame) -> DataFrame:
    """Pair each visit's doctor (`target`) with the patient's previous doctor (`source`)."""
    return with_lag(
        visits.selectExpr(
            *PATIENT_KEY, "appointmentdate", "appointmentid", "doctorfullname AS target"
        ),
        "source",
        "target",
        group=PATIENT_KEY,
        order=["appointmentdate", "appointmentid"],
        chunk=["appointmentdate", id_chunk(visits, "appointmentid")],
    )
