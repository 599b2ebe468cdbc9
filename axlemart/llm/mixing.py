"""Mix sources to target weights with hash thresholds, using built-in functions only.

A hash gives the documents a deterministic pseudorandom order. Each source is repeated for as many full epochs
as fit its target, and the remainder is filled with documents whose hash is below a threshold. The threshold
comes from a histogram of word counts by hash bucket, in which only the boundary bucket is refined.
Documents are never sorted, and the mix for a smaller target is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from axlemart.functions.names import unused_name
from axlemart.llm.tables import stored_steps
from axlemart.operators.joins import lookup
from axlemart.operators.ordering import number_rows
from axlemart.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - SAMPLING_HASH_BITS
    )


def _copy_count(sampling_hash: Column, quota: Column) -> Column:
    return quota["passes"] + (sampling_hash < quota["threshold"]).cast("long")


class SourceMixer:
    """Plans and samples mixes of a corpus of ``doc_id``, ``text`` and ``source``, computing sizes only once.

    A document's size is its word count, or 0 for null text. A null source is treated as its own source. Rows
    with the same id and text are all counted and are sampled together. An empty corpus gives empty results.
    """

    def __init__(self, docs: DataFrame, seed: int = 0):
        self._docs, self._seed = docs, seed
        word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast(
            "long"
        )
        doc_sizes = docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_hash(seed).alias("place"),
        )
        self._sizes = materialize(doc_sizes, "sizes")
        source_sizes = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        self._sources = materialize(source_sizes, "sources")

    def weights_in_turn(self, weights: Sequence[float]) -> DataFrame:
        """Assign each ``source`` a ``weight`` round-robin, ordering sources by code point with null last."""
        numbered = number_rows(
            self._sources.select("source"), ["source"], "number", first=0
        )
        weight = get(
            lit([float(value) for value in weights]),
            (col("number") % len(weights)).cast("int"),
        )
        return numbered.select("source", weight.alias("weight"))

    def plan(
        self, weights: DataFrame, volume: float = 1.0, max_repeats: int = 1
    ) -> DataFrame:
        """Allocate a word budget of ``volume`` times the corpus size across sources by ``weight``.

        Each source is capped at ``max_repeats`` times its size, and the excess is redistributed by weight.
        Sources without a positive weight get nothing, and multiple weights for a source are summed. Returns
        each ``source`` with its ``quota``: ``source_size``, ``target``, full ``passes`` and ``threshold``.
        """
        with stored_steps(weights.sparkSession) as persist_result:
            source_weights = materialize(
                weights.groupBy("source").agg(F.sum("weight").alias("weight")),
                "weights",
            )
            weighted = lookup(self._sources, source_weights, ["source"])
            weighted = materialize(
                weighted.withColumn("weight", greatest("weight", lit(0.0))), "weighted"
            )
            full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
            targets = _with_targets(weighted, volume, max_repeats).withColumn(
                "passes", full_epochs
            )
            remainders = targets.selectExpr(
                "source", "target - passes * source_size AS wanted"
            )
            allocations = lookup(
                targets, self._thresholds(remainders), ["source"]
            ).fillna({"threshold": 0})
            quota = struct("source_size", "target", "passes", "threshold")
            return persist_result(
                allocations.select("source", quota.alias("quota")), "mix-plan"
            )

    def _thresholds(self, remainders: DataFrame) -> DataFrame:
        """Find the hash threshold for each source whose sampled word count is closest to ``wanted``."""
        pending = materialize(
            remainders.filter("wanted > 0").withColumn("prefix", lit(0).cast("long")),
            "search",
        )
        thresholds = []
        cumulative_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("bucket")
        )
        for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
            prefixed = self._sizes.withColumn(
                "prefix", shiftright("place", shift + BUCKET_BITS)
            )
            boundary_buckets = materialize(
                lookup(
                    prefixed.filter("size > 0"), pending, ["source", "prefix"], "inner"
                )
                .groupBy("source", "wanted", shiftright("place", shift).alias("bucket"))
                .agg(
                    F.sum("size").alias("words"),
                    F.min("place").alias("low"),
                    F.max("place").alias("high"),
                )
                .withColumn("wanted", col("wanted") - (cumulative_words - col("words")))
                .filter("wanted > 0 AND wanted <= words"),
                "boundaries",
            )
            resolved = boundary_buckets.filter("low = high")
            thresholds.append(
                resolved.selectExpr(
                    "source", "low + IF(2 * wanted >= words, 1, 0) AS threshold"
                )
            )
            pending = boundary_buckets.filter("low < high").selectExpr(
                "source", "wanted", "bucket AS prefix"
            )
            if pending.isEmpty():
                break
        return materialize(reduce(DataFrame.unionByName, thresholds), "thresholds")

    def report(self, plan: DataFrame) -> DataFrame:
        """Report each document's ``size``, number of ``copies`` in the mix and sampled word count (``taken``).

        A source's sampled word count differs from its target by at most half of one document.
        """
        copies = _copy_count(col("place"), col("quota"))
        return lookup(self._sizes, plan, ["source"]).select(
            "doc_id",
            "size",
            "quota.source_size",
            "quota.target",
            (copies * col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def draw(self, plan: DataFrame) -> DataFrame:
        """Return one row per sampled document copy, numbered by ``epoch``. Replaces any existing ``epoch`` column."""
        quota_col = unused_name("quota", self._docs)
        copies = _copy_count(_sampling_hash(self._seed), col(quota_col))
        return (
            lookup(
                self._docs, plan.toDF("source", quota_col), ["source"], like=self._sizes
            )
            .withColumn(
                quota_col,
                explode(when(copies > 0, sequence(lit(1).cast("long"), copies))),
            )
            .drop("epoch")
            .withColumnRenamed(quota_col, "epoch")
        )


def _with_targets(sources: DataFrame, volume: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise words per unit weight until no more sources hit the cap."""
    cap = col("source_size").cast("double") * max_repeats
    words_per_weight, prev_exhausted_count = 0.0, -1
    while True:
        is_exhausted = col("weight") * words_per_weight > cap
        totals = sources.agg(
            count_if(is_exhausted).alias("exhausted"),
            (
                F.sum("source_size") * volume
                - F.sum(when(is_exhausted, cap).otherwise(0.0))
            ).alias("words"),
            F.sum(when(~is_exhausted, col("weight"))).alias("weight"),
        ).first()
        if totals.exhausted <= prev_exhausted_count or not totals.weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = totals.words / totals.weight
        prev_exhausted_count = totals.exhausted
