"""Score texts with a class-based bigram model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class), with add-one smoothing applied to
both factors. Exchange clustering assigns each frequent word to a class individually. Rare words have
too few contexts for that, so they are grouped by suffix and assigned as a group, which also gives
out-of-vocabulary words a class. Per-word counts and classes are stored in a vocabulary table that is
joined and never collected in full to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    shiftleft,
    when,
)

from axlemart.llm.arrays import (
    SLICE_BYTES,
    counts_to_offsets,
    expand_group_indices,
    rebatch_by_size,
    lists,
    mix64,
    apply_text_udf,
    to_utf8_buffer,
)
from axlemart.llm.exchange import (
    BOUNDARY_SYMBOL,
    cluster_symbols,
    get_code_dtype,
    pack_sequences,
)
from axlemart.llm.tables import stored_steps
from axlemart.operators.joins import lookup
from axlemart.operators.ordering import number_rows
from axlemart.operators.tuning import repartition_small_scan
from axlemart.storage.scratch import materialize

# End-of-text token. Words are never empty, so it cannot collide with a real word.
END_TOKEN = ""

MIN_WORD_COUNT = 10
SUFFIX_BYTES = 3

# Number of most frequent words shipped to every task, which keeps the skewed keys out of the join.
CACHED_WORDS = 1 << 17

# Each slice builds a hash table of words, so use larger slices to amortize the cost over many texts.
_SLICE_BYTES = 8 * SLICE_BYTES

_PARTIAL_ENCODING_SCHEMA = "n_tokens bigint, log_counts double, codes binary, others array<string>, places array<int>"

_COMPRESSION_OPTIONS = {"compression": "zstd"}


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text offsets. Splitting on an appended space yields the end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.fill_null("").cast(pa.string())), END_TOKEN, " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return tokens.flatten(), counts_to_offsets(tokens.value_lengths().to_numpy())


def _assign_suffix_groups(words: pa.Array, n_groups: int) -> np.ndarray:
    """Hash the last ``SUFFIX_BYTES`` bytes of each word into one of ``n_groups`` suffix groups."""
    data, offsets = to_utf8_buffer(words)
    data = np.append(data, np.uint8(0))
    suffixes = np.zeros(len(words), np.uint64)
    for bytes_from_end in range(1, SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8 | data[np.maximum(offsets[1:] - bytes_from_end, offsets[:-1])]
        )
    return (mix64(suffixes) % n_groups).view(np.int64)


def _encode_documents(
    docs_df: DataFrame, words: DataFrame, total_tokens: int, endings: np.ndarray
) -> DataFrame:
    """Replace each ``text`` with its packed token codes and add ``n_tokens``, ``n_known`` and ``log_counts``.

    ``words`` is a materialized table of ``word``, ``times`` and ``code`` from a corpus of ``total_tokens``
    tokens. The most frequent words are shipped to every task, and the rest are resolved with a join.
    Out-of-vocabulary words fall back to their suffix group's code in ``endings``, whose dtype all codes use.
    """
    cached_words = _get_most_frequent_words(words, total_tokens, CACHED_WORDS)

    def encode_cached(texts: pa.Array) -> pa.Array:
        tokens, offsets = _tokenize(texts)
        cache_indices = pc.index_in(tokens, cached_words["word"])
        counts, codes = (
            cached_words[name].take(cache_indices).fill_null(0).to_numpy()
            for name in ("times", "code")
        )
        codes = codes.astype(endings.dtype)
        uncached_indices = np.flatnonzero(counts == 0)
        uncached_tokens = tokens.take(uncached_indices)
        uncached_offsets = np.searchsorted(uncached_indices, offsets)
        codes[uncached_indices] = endings[
            _assign_suffix_groups(uncached_tokens, len(endings))
        ]
        codes[offsets[1:] - 1] = BOUNDARY_SYMBOL
        positions = uncached_indices - np.repeat(
            offsets[:-1], np.diff(uncached_offsets)
        )
        columns = {
            "n_tokens": np.diff(offsets),
            "log_counts": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
            "codes": pack_sequences(codes, offsets),
            "others": lists(uncached_tokens, uncached_offsets),
            "places": lists(positions.astype(np.int32), uncached_offsets),
        }
        return pa.record_batch(columns).to_struct_array()

    def apply_patches(packed_codes: pa.Array, patches: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(packed_codes)
        codes = data.view(endings.dtype).copy()
        offsets = offsets // endings.itemsize
        doc_indices, _ = expand_group_indices(
            patches.value_lengths().fill_null(0).to_numpy()
        )
        positions, patch_codes = np.divmod(patches.flatten().to_numpy(), 2**32)
        codes[offsets[doc_indices] + positions] = patch_codes
        return pack_sequences(codes, offsets)

    passthrough_cols = [name for name in docs_df.columns if name != "text"]
    encoding_col = apply_text_udf(
        encode_cached, _PARTIAL_ENCODING_SCHEMA, "text", _SLICE_BYTES
    ).alias("sums")
    partial_df = (
        docs_df.select(*passthrough_cols, encoding_col)
        .select(*passthrough_cols, "sums.*")
        .withColumn("row", monotonically_increasing_id())
    )
    partial_df = materialize(partial_df, "partial-codes", _COMPRESSION_OPTIONS)
    uncached_df = partial_df.select(
        "row", inline(arrays_zip("others", "places")).alias("word", "place")
    )
    patches_df = (
        lookup(uncached_df, words, ["word"], "inner")
        .groupBy("row")
        .agg(
            count("*").alias("n_joined"),
            F.sum(log10(col("times") + 1)).alias("log_joined"),
            collect_list(shiftleft(col("place").cast("long"), 32) + col("code")).alias(
                "patches"
            ),
        )
    )
    # Use a sort-merge join: both sides grow with the corpus and are far larger than their compressed sizes suggest.
    return partial_df.join(patches_df.hint("merge"), "row", "left").select(
        *passthrough_cols,
        arrow_udf(apply_patches, "binary")("codes", "patches").alias("text"),
        "n_tokens",
        expr("n_tokens - size(places) + coalesce(n_joined, 0) AS n_known"),
        expr("log_counts + coalesce(log_joined, 0) AS log_counts"),
    )


@dataclass(frozen=True)
class ClassModel:
    """Word counts and class assignments learned from a corpus.

    ``vocabulary`` holds the count (``times``) and ``class`` of each ``word``, and ``ending_classes`` holds the
    class of each suffix group. ``log_steps[i, j]`` is the log10 transition probability from class ``i`` to
    class ``j``, minus the log10 of the smoothed token count of class ``j``.
    """

    vocabulary: DataFrame
    tokens: int
    distinct: int
    ending_classes: np.ndarray
    log_steps: np.ndarray

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score the full ``text`` of each row. A null text is treated as empty and has only the end token.

        Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, the log10 probabilities ``base_score``
        (add-one unigrams) and ``score`` (this model), and ``perplexity``. Duplicate rows are scored separately.
        """
        class_dtype = self.ending_classes.dtype
        log_transitions = self.log_steps

        def score_transitions(packed_classes: pa.Array) -> pa.Array:
            data, offsets = to_utf8_buffer(packed_classes)
            class_ids = data.view(class_dtype)
            return pa.array(
                np.add.reduceat(
                    log_transitions[np.roll(class_ids, 1), class_ids],
                    offsets[:-1] // class_ids.itemsize,
                )
            )

        with stored_steps(docs_df.sparkSession) as store_result:
            words_df = self.vocabulary.withColumnRenamed("class", "code")
            encoded_df = _encode_documents(
                repartition_small_scan(docs_df.select("doc_id", "text")),
                words_df,
                self.tokens,
                self.ending_classes,
            )
            log_counts = col("log_counts")
            scores_df = encoded_df.select(
                "doc_id",
                "n_tokens",
                "n_known",
                lit(self.tokens).cast("long").alias("train_tokens"),
                (
                    log_counts
                    - col("n_tokens") * log10(lit(self.tokens + self.distinct + 1))
                ).alias("base_score"),
                (
                    log_counts + apply_text_udf(score_transitions, "double", "text")
                ).alias("score"),
            )
            return store_result(
                scores_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)")),
                "scores",
            )


def fit_class_model(
    docs_df: DataFrame, classes: int = 64, passes: int = 8, endings: int = 4096
) -> ClassModel:
    """Fit the model on the ``text`` column, lowercasing ASCII letters and splitting on ASCII whitespace.

    Words that occur at least ``MIN_WORD_COUNT`` times are clustered individually, and the rest are clustered
    as ``endings`` suffix groups. Each group reserves one count for an out-of-vocabulary word. Empty input
    produces a model that treats every word as out of vocabulary.
    """
    if classes < 2 or endings < 1:
        raise ValueError(
            "The model needs two classes and one group of endings at least"
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, 2 * _SLICE_BYTES):
            yield pa.record_batch(
                _tokenize(batch["text"])[0].value_counts().flatten(), ["word", "times"]
            )

    texts_df = repartition_small_scan(docs_df.select("text"))
    with stored_steps(docs_df.sparkSession) as store_result:
        partial_counts_df = texts_df.mapInArrow(
            count_words, "word string, times bigint"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("times").alias("times")),
            "word-counts",
        )
        is_common = (col("times") >= MIN_WORD_COUNT) & (col("word") != END_TOKEN)
        agg_exprs = expr("coalesce(sum(times), 0)"), count("*"), count_if(is_common)
        total_tokens, vocabulary_size, n_common = counts_df.agg(*agg_exprs).first()

        # Symbol order: the end token, the common words by descending count, then the suffix groups.
        n_symbols = 1 + n_common + endings
        suffix_symbols = np.arange(
            n_symbols - endings, n_symbols, dtype=get_code_dtype(n_symbols)
        )
        ranked_df = number_rows(
            counts_df.filter(is_common).withColumn("rarity", -col("times")),
            ["rarity", "word"],
            "code",
        )
        common_df = materialize(
            ranked_df.select("word", "times", "code"), "common-words"
        )
        with stored_steps(docs_df.sparkSession) as store_symbols:
            sequences_df = store_symbols(
                _encode_documents(
                    texts_df, common_df, total_tokens, suffix_symbols
                ).select("text"),
                "symbols",
            )
        symbol_classes, bigram_counts = cluster_symbols(
            sequences_df, n_symbols, classes, passes
        )

        def get_word_classes(words: pa.Array, codes: pa.Array) -> pa.Array:
            suffix_codes = pa.array(
                suffix_symbols[_assign_suffix_groups(words, endings)], pa.int64()
            )
            return pa.array(
                symbol_classes[pc.coalesce(codes, suffix_codes).to_numpy()], pa.int32()
            )

        remaining_df = counts_df.filter(~is_common).withColumn(
            "code", when(col("word") == END_TOKEN, BOUNDARY_SYMBOL)
        )
        class_col = arrow_udf(get_word_classes, "int")("word", "code").alias("class")
        vocabulary_df = store_result(
            common_df.unionByName(remaining_df).select("word", "times", class_col),
            "vocabulary",
        )
        # Add-one smoothing increases each class's token count by its number of words, observed or reserved.
        class_sizes = bigram_counts.sum(axis=0) + _count_words_per_class(
            vocabulary_df, symbol_classes[suffix_symbols], classes
        )
    smoothed_counts = (bigram_counts + 1) * (class_sizes > 0)
    transitions = (
        smoothed_counts
        / smoothed_counts.sum(axis=1, keepdims=True)
        / np.maximum(class_sizes, 1)
    )
    log_transitions = np.log10(
        transitions, where=transitions > 0, out=np.full(transitions.shape, -np.inf)
    )
    return ClassModel(
        vocabulary_df,
        total_tokens,
        vocabulary_size,
        symbol_classes[suffix_symbols],
        log_transitions,
    )


def _get_most_frequent_words(
    vocabulary_df: DataFrame, total_tokens: int, size: int
) -> pa.RecordBatch:
    """Collect the top ``size`` words by count. At most ``128 * size`` pass the filter, bounding the final merge."""
    candidates_df = vocabulary_df.filter(col("times") > total_tokens // (128 * size))
    top_words = candidates_df.orderBy(desc("times"), "word").limit(size).toArrow()
    words, counts, codes = (
        top_words[name].combine_chunks() for name in ("word", "times", "code")
    )
    return pa.record_batch(
        {"word": words.cast(pa.string()), "times": counts, "code": codes}
    )


def _count_words_per_class(
    vocabulary_df: DataFrame, suffix_classes: np.ndarray, classes: int
) -> np.ndarray:
    """Count the distinct words in each class, including one out-of-vocabulary word per suffix group."""
    words_per_class = np.bincount(suffix_classes, minlength=classes)
    for class_id, n_words in vocabulary_df.groupBy("class").count().collect():
        words_per_class[class_id] += n_words
    words_per_class[BOUNDARY_SYMBOL] = 1
    return words_per_class
