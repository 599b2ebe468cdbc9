"""Entry points that run each operator with its production settings on a full table in ``data_dir``."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from axlemart.llm import decontamination, language, quality, substrings, urls
from axlemart.llm.class_model import fit_class_model
from axlemart.llm.mixing import SourceMixer
from axlemart.llm.near_duplicates import group_near_duplicates
from axlemart.llm.neighbours import PostingIndex
from axlemart.operators.tuning import repartition_small_scan
from axlemart.storage.layer import Layer

GOOD_QUALITY = 0.7

# Weights are assigned to sources round-robin. The mix targets 1.5x the corpus size, with at most two epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_REPEATS = 2

URL_RULES = (
    urls.ManualRule(urls.ALLOW, "org", "/"),
    urls.ManualRule(urls.BLOCK, "example.org", "/es/"),
    urls.ManualRule(urls.BLOCK, "example.org", "/en/1"),
    urls.ManualRule(urls.ALLOW, "com", "/fr/"),
    urls.ManualRule(urls.BLOCK, "com", "/de/"),
)

# DuckDB reference query for the manual rule verdicts. Tests compare ``filter_urls`` against it.
MANUAL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(str(astuple(rule)) for rule in URL_RULES)}),
parts AS (
    SELECT
        page_id,
        lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEIGHBOURS = 5
QUERY_EVERY = 50


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Layer(spark, data_dir).read(name)


def _is_held_out(num_folds: int) -> Column:
    """Flag documents in the fold held out from training. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = _table(spark, data_dir, "documents")
    identifier = language.fit_identifier(docs.filter(~_is_held_out(4)))
    predictions = repartition_small_scan(docs).select(
        "doc_id", identifier.guess("text").alias("guess")
    )
    return predictions.select("doc_id", _is_held_out(4), "guess.*")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return group_near_duplicates(_table(spark, data_dir, "documents")).drop("digest")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long paragraphs and passages that appear in an earlier document, and report what was removed."""
    docs = _table(spark, data_dir, "documents")
    return substrings.build_repeat_report(docs, substrings.find_repeated_spans(docs))


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on six sevenths of the documents."""
    docs = _table(spark, data_dir, "documents")
    scores = fit_class_model(docs.filter(~_is_held_out(7))).score(docs)
    return scores.select("doc_id", _is_held_out(7), *scores.columns[1:])


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to at most 20% of an item's words."""
    docs = _table(spark, data_dir, "documents")
    matches = decontamination.find_contaminated_texts(
        docs, _table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(docs, matches)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on three quarters of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    score = quality.fit_classifier(
        docs, _table(spark, data_dir, "labels").filter(~_is_held_out(4))
    ).score("text")
    scored = repartition_small_scan(docs).select(
        "doc_id", _is_held_out(4), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= GOOD_QUALITY).cast("int"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL, using the manual rule verdicts as labels to mine additional rules."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = urls.mine_rules(
        pages.withColumn("verdict", urls.match_manual_rule("url", URL_RULES)["verdict"])
    )
    classified = urls.classify_urls(pages, URL_RULES, mined_rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five approximate nearest neighbours of every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    index = PostingIndex(vectors)
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return index.search(queries, NEIGHBOURS, index.tune(queries, NEIGHBOURS))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    mixer = SourceMixer(_table(spark, data_dir, "documents"))
    return mixer.report(
        mixer.plan(mixer.weights_in_turn(SOURCE_WEIGHTS), MIX_VOLUME, MAX_REPEATS)
    )
