"""Patient entity resolution: link the registrations and name variants of the same patient."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, translate

from carehouse.model.operational import PATIENT_KEY
from carehouse.operators.fuzzy import fuzzy_join
from carehouse.operators.graphs import connected_components
from carehouse.operators.rows import anti_join, keep_first, drop_nulls
from carehouse.operators.skew import skew_join
from carehouse.sources.folders import checkpoint, materialize

LINKAGE_COLUMNS = ("fullname", "phone", "email")


def match_orphans(appointments_df: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Fuzzy-match each unregistered name and birth date in appointments to a registered patient.

    The best match has the same birth date and the closest name, within an edit distance of two and
    ignoring ASCII case. Ties go to the lowest id. The match columns are null if there is no match.
    """
    registered_df = drop_nulls(patients_df, ["fullname", "birthdate"]).selectExpr(
        "patientid", "fullname AS patientfullname", "birthdate AS patientbirthdate"
    )
    appointment_counts_df = (
        drop_nulls(appointments_df, PATIENT_KEY)
        .groupBy(*PATIENT_KEY)
        .agg(count("*").alias("appointment_count"))
    )
    orphans_df = checkpoint(
        anti_join(
            appointment_counts_df,
            registered_df.select(*PATIENT_KEY).distinct(),
            PATIENT_KEY,
        )
    )

    normalized_df = registered_df.withColumnRenamed(
        "patientfullname", "matched_name"
    ).withColumn("spelling", _lowercase_ascii("matched_name"))
    candidate_pairs_df = fuzzy_join(
        orphans_df.select(
            *PATIENT_KEY, _lowercase_ascii("patientfullname").alias("misspelling")
        ),
        keep_first(normalized_df, ["patientbirthdate", "spelling"], "patientid"),
        "misspelling",
        "spelling",
        equal=["patientbirthdate"],
    )
    best_matches_df = candidate_pairs_df.groupBy(*PATIENT_KEY).agg(
        F.min(struct("distance", "patientid", "matched_name")).alias("best")
    )
    return orphans_df.join(best_matches_df, list(PATIENT_KEY), "left").select(
        *PATIENT_KEY,
        "appointment_count",
        "best.patientid",
        "best.matched_name",
        "best.distance",
    )


def cluster_registrations(patients_df: DataFrame) -> DataFrame:
    """Cluster registrations transitively by a shared birth date plus name, phone or email.

    Return one row per registration, with its cluster's lowest id and size. Empty values never match.
    """
    match_key = ["birthdate", "kind", "value"]
    attributes_df = patients_df.unpivot(
        ["patientid", "birthdate"], list(LINKAGE_COLUMNS), "kind", "value"
    )
    attributes_df = attributes_df.filter("birthdate IS NOT NULL AND value <> ''")
    # Link each registration to the lowest id with the same match key to avoid generating all pairs.
    shared_keys_df = (
        attributes_df.groupBy(*match_key)
        .agg(F.min("patientid").alias("first"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges_df = skew_join(attributes_df, shared_keys_df, match_key).select(
        "patientid", "first"
    )

    components_df = materialize(
        connected_components(edges_df).toDF("patientid", "component")
    )
    clusters_df = components_df.groupBy("component").agg(
        F.min("patientid").alias("lowest"), count("*").alias("size")
    )
    return (
        patients_df.select("patientid")
        .join(skew_join(components_df, clusters_df, ["component"]), "patientid", "left")
        .selectExpr(
            "patientid",
            "coalesce(lowest, patientid) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def _lowercase_ascii(column_name: str) -> Column:
    return translate(column_name, ascii_uppercase, ascii_lowercase)
