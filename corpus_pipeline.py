"""Turn the raw ``documents`` of a data folder into a training mix.

Each stage takes the documents that the one before it kept, and is stored as Parquet before the next
reads it, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from axlemart.llm import decontamination, language, near_duplicates, substrings
from axlemart.llm.jobs import MAX_REPEATS, MIX_VOLUME, SOURCE_WEIGHTS
from axlemart.llm.mixing import SourceMixer
from axlemart.operators.tuning import repartition_small_scan
from axlemart.session import build_session
from axlemart.storage.layer import Layer
from axlemart.storage.scratch import drop_scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages or contain no letters.

    A null ``lang`` is filled in. If no document has a ``lang``, none can be identified and all are dropped.
    """
    return language.filter_by_language(
        repartition_small_scan(docs), language.fit_identifier(docs)
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each cluster of exact and near duplicates, and drop duplicate rows."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.group_near_duplicates(docs)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans found in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    return substrings.remove_repeated_spans(
        docs, substrings.find_repeated_spans(docs)
    ).withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table. Null and empty texts are kept."""
    contaminated_df = decontamination.find_contaminated_texts(
        docs, Layer(spark, sf_dir).read("benchmark")
    )
    return decontamination.drop_contaminated(docs, contaminated_df)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each document's copies by ``epoch``."""
    mixer = SourceMixer(docs)
    return mixer.draw(
        mixer.plan(mixer.weights_in_turn(SOURCE_WEIGHTS), MIX_VOLUME, MAX_REPEATS)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``. Empty input produces an empty mix."""
    docs = Layer(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline in a dedicated Spark session and write the training mix."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the mix")
    args = parser.parse_args()
    with build_session() as spark:
        try:
            run(spark, args.data_dir).write.parquet(args.output)
        finally:
            drop_scratch(spark)


if __name__ == "__main__":
    main()
