"""Find recurring defect phrases in complaints, such as "water pump leaked", and the affected vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, desc

from axlemart.models import phrases
from axlemart.operators.joins import lookup, with_group_totals
from axlemart.operators.ranking import first_per_key
from axlemart.storage.scratch import materialize

PHRASE_WORDS = 6

# A theme must be concentrated in one component, which distinguishes defects from their consequences.
MIN_COMPONENT_SHARE = 1 / 3


def assign_clause_themes(clauses: DataFrame) -> DataFrame:
    """Return each clause's ``theme`` (longest discriminative phrase of two or more words) and its component."""
    clause_counts = phrases.count_clauses(clauses)
    discriminative_phrases = phrases.find_discriminative_phrases(
        clause_counts, PHRASE_WORDS
    )
    candidates = discriminative_phrases.filter(
        (col("length") >= 2) & (col("share") >= MIN_COMPONENT_SHARE)
    )
    order_by = [desc("length"), desc("uses"), asc("phrase"), asc("component")]
    top_matches = first_per_key(
        phrases.match_phrases(clause_counts, candidates, PHRASE_WORDS),
        ["clause_id"],
        order_by,
    )
    return top_matches.select("clause_id", col("phrase").alias("theme"), "component")


def summarize_defect_themes(processed: DataFrame) -> DataFrame:
    """Return one row per theme and affected vehicle.

    ``component`` is the theme's dominant component and ``theme_complaints`` is its total complaint count.
    ``complaints`` is the count for the vehicle, and ``lift`` is the theme's share of the vehicle's complaints
    divided by its share of all complaints.
    """
    complaints = materialize(phrases.get_complaint_descriptions(processed), "described")
    clauses = materialize(phrases.split_clauses(complaints), "clauses")
    mentions = clauses.select("complaint_id", "vehicle", phrases.clause_id())
    theme_counts = materialize(
        lookup(
            mentions,
            materialize(assign_clause_themes(clauses), "themes"),
            ["clause_id"],
            "inner",
        )
        .groupBy("theme", "component", "vehicle")
        .agg(count_distinct("complaint_id").alias("complaints")),
        "affected",
    )
    vehicle_totals = materialize(
        complaints.groupBy("vehicle").agg(count("*").alias("described")), "vehicles"
    )

    with_totals = with_group_totals(
        theme_counts, ["theme"], F.sum("complaints").alias("theme_complaints")
    )
    overall_share = (
        col("theme_complaints") / vehicle_totals.agg(F.sum("described")).scalar()
    )
    return (
        lookup(with_totals, vehicle_totals, ["vehicle"], like=theme_counts)
        .withColumn("lift", col("complaints") / col("described") / overall_share)
        .select(
            "theme", "component", "theme_complaints", "vehicle.*", "complaints", "lift"
        )
    )
