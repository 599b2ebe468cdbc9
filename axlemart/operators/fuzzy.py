"""An exact edit-distance join that compares only names which share a signature.

Two names within distance d can be made equal by deleting at most d characters from each. These deletion
variants are highly selective signatures, but their number grows steeply with length. Long names are split
into d + 1 segments instead: d edits leave at least one segment intact, shifted by at most d positions
(Li, Deng, Wang and Feng, VLDB 2012). Neither scheme produces false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, levenshtein, xxhash64

from axlemart.operators.tuning import repartition_for_fan_out

LONG_NAME_THRESHOLD = 32


def fuzzy_match_names(
    names: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Match the ``name`` columns of two tables within each group, up to a maximum Levenshtein distance.

    Returns distinct rows of ``group_cols``, ``name``, ``candidate`` and ``edit_distance``.
    """
    names = repartition_for_fan_out(names)
    candidates = repartition_for_fan_out(candidates)
    length = F.length("name")
    # Each candidate is indexed under one scheme. Names near the threshold can match either, so they probe both.
    index = _generate_deletion_variants(
        candidates.filter(length <= LONG_NAME_THRESHOLD), group_cols, max_distance
    ).union(
        _generate_segments(
            candidates.filter(length > LONG_NAME_THRESHOLD),
            group_cols,
            max_distance,
            slack=0,
        )
    )
    probes = _generate_deletion_variants(
        names.filter(length <= LONG_NAME_THRESHOLD + max_distance),
        group_cols,
        max_distance,
    ).union(
        _generate_segments(
            names.filter(length > LONG_NAME_THRESHOLD - max_distance),
            group_cols,
            max_distance,
            slack=max_distance,
        )
    )
    # Force a sort-merge join: size estimates ignore the signature fan-out, so a broadcast is unsafe.
    return (
        probes.join(
            index.withColumnRenamed("name", "candidate").hint("merge"),
            ["signature", *group_cols],
        )
        .select(*group_cols, "name", "candidate")
        .distinct()
        .withColumn("edit_distance", levenshtein("name", "candidate", max_distance))
        .filter("edit_distance >= 0")
    )


def _generate_deletion_variants(
    names: DataFrame, group_cols: Sequence[str], max_deletions: int
) -> DataFrame:
    """Hash every variant with up to ``max_deletions`` characters deleted, right to left. Position 0 is a no-op."""
    variants = names.selectExpr(
        *group_cols, "name", "name AS variant", "length(name) + 1 AS cut"
    )
    for _ in range(max_deletions):
        variants = variants.withColumn(
            "cut", expr("explode(sequence(0, greatest(cut - 1, 0)))")
        )
        variants = variants.withColumn(
            "variant", expr("left(variant, cut - 1) || substr(variant, cut + 1)")
        )
    return variants.select(*group_cols, "name", xxhash64("variant").alias("signature"))


def _generate_segments(
    names: DataFrame, group_cols: Sequence[str], max_distance: int, slack: int
) -> DataFrame:
    """Hash each name's segments for every length difference and shift within ``slack`` that a match may have."""
    offsets = expr(f"explode(sequence({-slack}, {slack}))")
    start, end = (
        f"CAST(size * {segment} DIV {max_distance + 1} AS INT)"
        for segment in ("piece", "(piece + 1)")
    )
    return (
        names.withColumn("stretch", offsets)
        .withColumn("shift", offsets)
        .withColumn("piece", expr(f"explode(sequence(0, {max_distance}))"))
        .withColumn("size", expr("length(name) + stretch"))
        .withColumn("text", expr(f"substr(name, {start} + shift + 1, {end} - {start})"))
        .select(
            *group_cols, "name", xxhash64("size", "piece", "text").alias("signature")
        )
    )
