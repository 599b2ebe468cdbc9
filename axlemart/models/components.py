"""Predict the failed component from a complaint description by weighted voting of discriminative phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, desc, explode, expr, mode, size

from axlemart.models import phrases
from axlemart.models.features import held_out
from axlemart.operators.joins import lookup
from axlemart.operators.ranking import first_per_key
from axlemart.storage.scratch import materialize

PHRASE_WORDS = 3


def fit(train_df: DataFrame) -> DataFrame:
    """Fit the model, returning each phrase's ``vote`` weight for a component.

    Votes are integers, so their sum does not depend on order and identical texts get identical predictions.
    """
    clause_counts = phrases.count_clauses(phrases.split_clauses(train_df))
    vote = expr("CAST(1000 * share * ln(lift) AS BIGINT) AS vote")
    return phrases.find_discriminative_phrases(clause_counts, PHRASE_WORDS).select(
        "phrase", "length", "component", vote
    )


def predict_components(complaints: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``component`` with the highest total vote for each complaint that contains a known phrase."""
    total_vote = F.sum("vote").alias("vote")
    clauses = materialize(
        phrases.split_clauses(complaints.select("complaint_id", "text")), "clauses"
    )
    matched = phrases.match_phrases(clauses, model, PHRASE_WORDS)
    clause_votes = materialize(
        matched.groupBy("clause_id", "component").agg(total_vote), "votes"
    )
    complaint_votes = lookup(
        clauses.select("complaint_id", phrases.clause_id()),
        clause_votes,
        ["clause_id"],
        "inner",
    )
    scores = complaint_votes.groupBy("complaint_id", "component").agg(total_vote)
    return first_per_key(scores, ["complaint_id"], [desc("vote"), asc("component")])


def classify_complaints(processed: DataFrame) -> DataFrame:
    """Return the ``predicted_component`` for each held-out or unlabelled complaint.

    Texts without a discriminative phrase default to the most frequent component.
    """
    complaints = materialize(
        phrases.get_complaint_descriptions(processed).drop("vehicle"), "described"
    )
    has_label = size("components") > 0
    is_train = has_label & ~held_out("complaint_id")
    train_df = complaints.filter(is_train)
    inference_df = complaints.filter(~is_train)

    labels = train_df.select(explode("components").alias("label"))
    most_frequent_label = labels.agg(mode("label", deterministic=True)).scalar()
    return inference_df.join(
        predict_components(inference_df, fit(train_df)), "complaint_id", "left"
    ).select(
        "complaint_id",
        has_label.alias("has_label"),
        coalesce("component", most_frequent_label).alias("predicted_component"),
    )
