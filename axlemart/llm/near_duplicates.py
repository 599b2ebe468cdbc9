"""Find and drop near-duplicate documents using LSH banding of DartMinHash signatures."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, struct

from axlemart.functions.names import unused_name
from axlemart.llm.arrays import apply_text_udf
from axlemart.llm.banding import LshBanding, cluster_by_similarity
from axlemart.llm.darts import dart_minhash
from axlemart.llm.tables import stored_steps, text_digest
from axlemart.llm.words import TokenizedTexts
from axlemart.operators.joins import lookup, with_group_totals
from axlemart.operators.tuning import repartition_small_scan
from axlemart.storage.scratch import materialize


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 192,
) -> DataFrame:
    """Return ``doc_id``, ``cluster_id``, ``cluster_size``, ``is_duplicate`` and text ``digest`` for each document.

    Two documents match if the count-weighted Jaccard similarity of their word shingles is at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and every match is
    verified exactly. Clusters are connected components identified by their lowest document id. All other
    documents in a cluster are marked as duplicates.

    A text shorter than ``shingle_size`` words forms one shingle. Texts without words match only if equal,
    with null treated as empty. Rows with the same id and text count as one document. Null ids sort last.
    """
    banding = LshBanding.tuned(threshold, recall, max_hashes)

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts(texts)
        return banding.keys(
            dart_minhash(tokens.shingles(shingle_size), banding.hashes),
            tokens.counts > 0,
        )

    texts = docs.select("doc_id", "text", text_digest().alias("digest"))
    with stored_steps(docs.sparkSession) as persist_result:
        sketches = repartition_small_scan(texts).select(
            "doc_id",
            "digest",
            coalesce(octet_length("text"), lit(0)).alias("bytes"),
            apply_text_udf(compute_band_keys, "array<bigint>", "text").alias("bands"),
        )
        sketches = materialize(sketches, "sketches")
        components = cluster_by_similarity(
            sketches, texts.drop("doc_id"), shingle_size, threshold
        )
        members = lookup(
            sketches.select("doc_id", "digest"), components, ["digest"]
        ).distinct()
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
        aggregates = F.min(sort_key).alias("first"), count("*").alias("cluster_size")
        clusters = with_group_totals(
            materialize(members, "members"), ["class"], *aggregates
        ).select(
            "doc_id",
            col("first.doc_id").alias("cluster_id"),
            "cluster_size",
            (sort_key != col("first")).alias("is_duplicate"),
            "digest",
        )
        return persist_result(clusters, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the first document of each cluster unchanged, choosing one row arbitrarily if it has several."""
    join_key = unused_name("document", docs)
    canonical_keys = clusters.filter(~col("is_duplicate")).select(
        struct("doc_id", "digest").alias(join_key)
    )
    keyed_docs = docs.withColumn(
        join_key, struct("doc_id", text_digest().alias("digest"))
    )
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(canonical_keys, join_key, "left_semi")
        .drop(join_key)
    )
