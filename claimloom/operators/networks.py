"""Graph analysis of claims: patients linked by shared policies, and doctors linked by shared patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.nested import extract_date, extract_text
from claimloom.operators.graphs import connected_components, page_rank
from claimloom.operators.ordering import with_previous
from claimloom.operators.skew import LookupTable
from claimloom.session import materialize


def find_coverage_groups(edi: DataFrame) -> DataFrame:
    """Group the patients in flattened EDI claims into connected components linked by shared member ids.

    The group id is the group's smallest patient id. A patient without a member id forms a singleton group.
    """
    links = materialize(
        edi.filter(F.isnotnull("patient_id"))
        .select("patient_id", "member_id")
        .distinct()
    )
    insured = links.filter(F.isnotnull("member_id"))
    # Connecting a member's patients to a single anchor patient preserves the components with at most one edge per link.
    anchors = LookupTable(
        insured.groupBy("member_id").agg(F.min("patient_id").alias("anchor")),
        ["member_id"],
    )
    edges = anchors.onto(insured, "inner").select(
        F.col("patient_id").alias("a"), F.col("anchor").alias("b")
    )

    patients = (
        links.select("patient_id", F.lit(0).alias("members"))
        .union(anchors.table.select("anchor", F.lit(1)))
        .groupBy("patient_id")
        .agg(F.sum("members").alias("members"))
        .join(
            connected_components(edges).withColumnRenamed("node", "patient_id"),
            "patient_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "patient_id"))
    )
    patients = materialize(patients)
    groups = patients.groupBy("component").agg(
        F.min("patient_id").alias("group_id"),
        F.count("*").alias("patient_count"),
        F.sum("members").alias("member_count"),
    )
    return (
        LookupTable(groups, ["component"])
        .onto(patients, "inner")
        .drop("component", "members")
    )


def build_doctor_flow_edges(clinic: DataFrame) -> DataFrame:
    """Build ``(source, target, weight)`` edges that count patient transitions from one doctor to another."""
    visits = clinic.select(
        extract_text(clinic, "patient_id").alias("patient_id"),
        extract_date(clinic, "encounter_date").alias("day"),
        extract_text(clinic, "doctor_id").alias("target"),
    )
    lagged_visits = with_previous(
        visits.dropna().distinct(), ["patient_id"], ["day", "target"], "target"
    )
    transitions = lagged_visits.withColumnRenamed("previous", "source").filter(
        F.col("source") != F.col("target")
    )
    return transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))


def rank_doctors_by_flow(clinic: DataFrame) -> DataFrame:
    """Rank doctors by PageRank over the graph of patient transitions between doctors."""
    return page_rank(build_doctor_flow_edges(clinic)).toDF(
        "doctor_id", "flow_rank", "inflow"
    )
