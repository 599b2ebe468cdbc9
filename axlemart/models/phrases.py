"""Extract phrases that identify the failed component from complaint descriptions.

Most of a description covers dealers, costs and weather, regardless of the component. Discriminative
phrases are n-grams that co-occur with one component far more often than expected by chance. They are
found by counting and stored in a table, so neither the vocabulary nor the labels have to fit in memory.

Descriptions are split into clauses, and identical clauses are aggregated before n-gram extraction, so
boilerplate sentences add almost no cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    lower,
    md5,
    regexp_replace,
    split,
    struct,
    trim,
    unhex,
)

from axlemart.operators.cleaning import drop_null_keys
from axlemart.operators.joins import lookup
from axlemart.operators.staging import StageSpec, stage
from axlemart.operators.tuning import repartition_for_fan_out
from axlemart.storage.scratch import materialize
from axlemart.vehicles.recipe import VEHICLE_COLUMNS

# A phrase is discriminative if it is at least twice as frequent for a component as overall, and the
# log-likelihood ratio test (Dunning, 1993) is significant at p < 0.0001.
MIN_LIFT = 2.0
MIN_LOG_LIKELIHOOD = 15.2

CLAUSE_DELIMITERS = r".,;:!?\n"
ARTICLES = ("a", "an", "the")

_DESCRIPTION_SPEC = StageSpec(
    columns=("complaint_id", *VEHICLE_COLUMNS, "component", "complaint_description"),
    keys=("make", "model", "component"),
    whole_numbers=("model_year",),
)


def get_complaint_descriptions(processed: DataFrame) -> DataFrame:
    """Return the ``text``, ``vehicle`` and set of ``components`` for each complaint that has a description."""
    return (
        drop_null_keys(stage(processed, _DESCRIPTION_SPEC), ["complaint_id"])
        .groupBy("complaint_id")
        .agg(
            F.min("complaint_description").alias("text"),
            F.max(struct(*VEHICLE_COLUMNS)).alias(
                "vehicle"
            ),  # nulls sort first, so max prefers non-null values
            collect_set("component").alias(
                "components"
            ),  # low cardinality, so the set stays small
        )
        .filter("text IS NOT NULL")
    )


def split_clauses(complaints: DataFrame) -> DataFrame:
    """Explode each ``text`` into one row per distinct ``clause``, keeping only its lowercased words."""
    # Collapse anything between two words to one space. Not matching single spaces is much faster.
    separator_pattern = (
        rf"[^\p{{L}}{CLAUSE_DELIMITERS}]{{2,}}|[^\p{{L}}{CLAUSE_DELIMITERS} ]"
    )
    clauses = split(
        regexp_replace(lower("text"), separator_pattern, " "), f"[{CLAUSE_DELIMITERS}]"
    )
    return (
        complaints.withColumn("clause", explode(array_distinct(clauses)))
        .withColumn("clause", trim("clause"))
        .filter("clause != ''")
        .drop("text")
    )


def count_clauses(clauses: DataFrame) -> DataFrame:
    """Materialize the ``uses`` count per clause and ``component``, which is null for unlabelled complaints."""
    labelled = clauses.select("clause", explode_outer("components").alias("component"))
    return materialize(
        labelled.groupBy("clause", "component").agg(count("*").alias("uses")),
        "clause-uses",
    )


def clause_id() -> Column:
    """Return a hash of ``clause``, which avoids copying a long clause's text into each of its many phrase rows."""
    return unhex(md5("clause")).alias("clause_id")


def _explode_phrases(max_words: int) -> Column:
    """Explode ``clause`` into one row per ``phrase``: an n-gram of ``length`` words, excluding articles."""
    words_sql = f"filter(split(clause, ' '), word -> word NOT IN {ARTICLES})"
    ngram_sql = "named_struct('phrase', array_join(slice(words, start + 1, length), ' '), 'length', length)"
    per_start_sql = f"transform(sequence(1, least({max_words}, size(words) - start)), length -> {ngram_sql})"
    ngrams_sql = f"transform(array({words_sql}), words -> flatten(transform(words, (word, start) -> {per_start_sql})))"
    return inline(expr(f"{ngrams_sql}[0]"))


def find_discriminative_phrases(clause_counts: DataFrame, max_words: int) -> DataFrame:
    """Return phrases associated with a ``component``, with its ``share`` of their occurrences and the ``lift``."""
    labelled = drop_null_keys(clause_counts, ["component"])
    priors = labelled.groupBy("component").agg(F.sum("uses").alias("prior"))
    priors = priors.withColumn(
        "prior", col("prior") / labelled.agg(F.sum("uses")).scalar()
    )
    counts = (
        labelled.select("component", "uses", _explode_phrases(max_words))
        .groupBy("phrase", "length", "component")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("all_uses", F.sum("uses").over(Window.partitionBy("phrase")))
        .withColumn("share", col("uses") / col("all_uses"))
    )
    complement_term = (
        "coalesce((all_uses - uses) * ln(try_divide(1 - share, 1 - prior)), 0)"
    )
    return (
        lookup(counts, materialize(priors, "priors"), ["component"], like=labelled)
        .withColumn("lift", col("share") / col("prior"))
        .filter(
            f"lift >= {MIN_LIFT} AND 2 * (uses * ln(lift) + {complement_term}) >= {MIN_LOG_LIKELIHOOD}"
        )
        .select("phrase", "length", "component", "uses", "share", "lift")
    )


def match_phrases(clauses: DataFrame, phrases: DataFrame, max_words: int) -> DataFrame:
    """Join each distinct clause's ``clause_id`` to the rows of ``phrases`` that occur in the clause."""
    distinct_clauses = repartition_for_fan_out(
        clauses.select("clause").distinct().select("clause", clause_id())
    )
    ngrams = distinct_clauses.select("clause_id", _explode_phrases(max_words))
    return lookup(
        ngrams, materialize(phrases, "phrases"), ["phrase", "length"], "inner"
    )
