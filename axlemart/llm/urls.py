"""Classify URLs with manual rules, falling back to association rules mined from labelled URLs."""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from axlemart.llm.arrays import apply_text_udf
from axlemart.llm.tables import stored_steps
from axlemart.operators.joins import lookup
from axlemart.operators.sets import union_all
from axlemart.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# FP-growth enumerates frequent itemsets of every size, so baskets with more tokens than this are mined level-wise.
MAX_BASKET_TOKENS = 10

# Frequent itemsets up to this size are mined from blocked URLs only. Larger ones are built by extending them.
SEED_TOKENS = 3

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"\p{L}+|\p{N}+"

# Maps each sorted itemset to the number of (blocked, allowed) URLs that contain it.
_VerdictCounts = dict[tuple[str, ...], tuple[int, int]]


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct words and numbers in the host, path and query, such as ``host:casino`` or ``path:en``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        part = lower(regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group))
        return transform(
            regexp_extract_all(part, lit(_TOKEN_PATTERN), 0),
            lambda word: concat(lit(prefix), word),
        )

    return array_distinct(
        concat(
            tokenize_part("host:", 1),
            tokenize_part("path:", 2),
            tokenize_part("query:", 3),
        )
    )


@dataclass(frozen=True)
class ManualRule:
    """A verdict for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def match_manual_rule(url: Column | str, rules: Sequence[ManualRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null. Block rules win ties."""
    host = concat(lit("."), extract_host(url))
    path = extract_path(url)
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path), rule_struct
        )
    return best_match


@dataclass(frozen=True)
class MinedRule:
    """An association rule that blocks URLs containing all of ``tokens``, with its support and confidence."""

    tokens: tuple[str, ...]
    support: float
    confidence: float


class TokenIndex:
    """An inverted index of token itemsets. Each itemset is indexed only by its least frequent token."""

    def __init__(self, itemsets: Sequence[tuple[str, ...]]):
        token_counts = Counter(token for tokens in itemsets for token in tokens)
        self._postings = defaultdict(list)
        for idx, tokens in enumerate(itemsets):
            self._postings[min(tokens, key=token_counts.get)].append(
                (idx, frozenset(tokens))
            )

    def matches(self, token_string: str) -> list[int]:
        """Return the indices of the itemsets contained in a space-separated string of tokens."""
        tokens = set(token_string.split(" "))
        return [
            idx
            for token in tokens
            for idx, itemset in self._postings.get(token, ())
            if itemset <= tokens
        ]


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_urls: int = 3,
) -> list[MinedRule]:
    """Mine block rules, strongest first, from all rows of ``url`` and ``verdict``. Unknown verdicts are ignored.

    A rule can have any number of tokens. Its blocked matches must reach both ``min_support`` of all rows and
    ``min_urls``, and make up at least ``min_confidence`` of its matches. Rules that are supersets of another
    rule are pruned. Duplicate rows all count, and every token of a URL is used regardless of its length.
    """
    with stored_steps(labelled.sparkSession):
        valid_rows = labelled.filter(col("verdict").isin(ALLOW, BLOCK))
        urls = valid_rows.select(
            tokenize_url("url").alias("tokens"),
            (col("verdict") == BLOCK).alias("blocked"),
        )
        urls = materialize(urls, "labelled-urls")
        total = urls.count()
        min_count = max(min_urls, math.ceil(min_support * total), 1)

        def collect_frequent(matches: Column) -> list[tuple]:
            """Return (value, blocked count, allowed count) for array values in at least ``min_count`` blocked URLs."""
            matched = urls.select("blocked", matches.alias("matches"))
            grouped = matched.select(
                "blocked", explode("matches").alias("match")
            ).groupBy("match")
            counts = grouped.agg(
                count_if("blocked").alias("blocks"), count_if(~col("blocked"))
            )
            return counts.filter(col("blocks") >= min_count).collect()

        def count_itemsets(candidates: list[tuple[str, ...]]) -> _VerdictCounts:
            index = TokenIndex(candidates)

            def match_itemsets(tokens: pa.Array) -> pa.Array:
                return pa.array(
                    map(index.matches, tokens.to_pylist()), pa.list_(pa.int32())
                )

            indices = apply_text_udf(
                match_itemsets, "array<int>", array_join("tokens", " ")
            )
            return {
                candidates[idx]: (blocked, allowed)
                for idx, blocked, allowed in collect_frequent(indices)
            }

        frequent = {
            (token,): (blocked, allowed)
            for token, blocked, allowed in collect_frequent(col("tokens"))
        }
        low_confidence = [
            token
            for (token,), counts in frequent.items()
            if _confidence(*counts) < min_confidence
        ]
        items = array_sort(F.filter("tokens", lambda token: token.isin(low_confidence)))
        size = SEED_TOKENS
        frequent |= count_itemsets(
            _find_candidate_itemsets(
                urls.filter("blocked").select(items.alias("items")), min_count, size
            )
        )
        while extended := _extend_itemsets(frequent, size, min_confidence):
            frequent |= count_itemsets(extended)
            size += 1
    rules = [
        MinedRule(tokens, counts[0] / total, _confidence(*counts))
        for tokens, counts in frequent.items()
    ]
    confident_rules = {
        rule.tokens: rule for rule in rules if rule.confidence >= min_confidence
    }
    minimal_rules = [
        rule
        for tokens, rule in confident_rules.items()
        if not any(
            subset in confident_rules
            for size in range(1, len(tokens))
            for subset in combinations(tokens, size)
        )
    ]
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def _confidence(blocked: int, allowed: int) -> float:
    return blocked / (blocked + allowed)


def _extend_itemsets(
    frequent: _VerdictCounts, size: int, min_confidence: float
) -> list[tuple[str, ...]]:
    """Generate candidate itemsets of ``size + 1`` tokens that could form a rule or part of one.

    Each token must exclude an allowed URL that the others match. Otherwise, any rule containing the itemset is
    at least as confident without that token. This avoids trying every combination of always co-occurring tokens.
    """
    extendable = {
        tokens
        for tokens, (blocked, allowed) in frequent.items()
        if len(tokens) == size
        and _confidence(blocked, allowed) < min_confidence
        and all(
            frequent[subset][1] > allowed for subset in combinations(tokens, size - 1)
        )
    }
    suffixes_by_prefix = defaultdict(list)
    for tokens in sorted(extendable):
        suffixes_by_prefix[tokens[:-1]].append(tokens[-1])
    candidates = (
        prefix + pair
        for prefix, suffixes in suffixes_by_prefix.items()
        for pair in combinations(suffixes, 2)
    )
    return [
        tokens
        for tokens in candidates
        if extendable.issuperset(combinations(tokens, size))
    ]


def _find_candidate_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> list[tuple[str, ...]]:
    """Return itemsets of 2 to ``max_tokens`` tokens, including all that occur in at least ``min_count`` baskets.

    Short and long baskets are mined separately (Savasere, Omiecinski and Navathe 1995). The two thresholds
    sum to ``min_count + 1``, so an itemset below both cannot be frequent.
    """
    baskets = materialize(baskets, "baskets")
    is_long = F.size("items") > MAX_BASKET_TOKENS
    short_baskets = baskets.filter(~is_long & (F.size("items") > 1))
    long_baskets = baskets.filter(is_long)
    short_count = short_baskets.count()
    long_count = long_baskets.count()
    long_threshold = min(long_count, min_count // 2) + 1
    short_threshold = min_count + 1 - long_threshold
    itemset_dfs = (
        list(_iter_frequent_itemsets(long_baskets, long_threshold, max_tokens))
        if long_count >= long_threshold
        else []
    )
    if short_count >= short_threshold:
        itemset_dfs.append(
            FPGrowth(minSupport=(short_threshold - 0.5) / short_count)
            .fit(short_baskets)
            .freqItemsets.select("items")
        )
    candidates = (
        union_all(itemset_dfs).filter(F.size("items").between(2, max_tokens)).collect()
        if itemset_dfs
        else []
    )
    return sorted({tuple(sorted(items)) for (items,) in candidates})


def _iter_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield the frequent ``items`` of each size by extending the previous size. Identical baskets are merged first."""
    prefixes = (
        baskets.groupBy("items")
        .count()
        .selectExpr("items AS later", "slice(items, 1, 0) AS items", "count")
    )
    prefixes = materialize(prefixes, "long-baskets")
    for _ in range(max_tokens):
        extended = prefixes.selectExpr(
            "*", "posexplode(later) AS (place, token)"
        ).selectExpr(
            "slice(later, place + 2, size(later)) AS later",
            "array_append(items, token) AS items",
            "count",
        )
        totals = extended.groupBy("items").agg(F.sum("count").alias("count"))
        frequent = materialize(
            totals.filter(col("count") >= min_count).select("items"), "frequent-items"
        )
        yield frequent
        prefixes = lookup(extended, frequent, ["items"], "left_semi")


def classify_urls(
    pages: DataFrame,
    manual_rules: Sequence[ManualRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Add ``host``, ``path``, the manual ``rule``, the ``verdict`` and the strongest matching ``mined_rule``.

    A matching manual rule takes precedence. Otherwise a URL is blocked if a mined rule matches, and all others
    are allowed, including null and malformed URLs. Every row is classified, without a shuffle. Existing
    columns with these names are overwritten.
    """
    index = TokenIndex([rule.tokens for rule in mined_rules])
    rule_names = [" ".join(rule.tokens) for rule in mined_rules]

    def match_best_rule(tokens: pa.Array) -> pa.Array:
        indices = [
            min(index.matches(url_tokens), default=None)
            for url_tokens in tokens.to_pylist()
        ]
        return pa.array(rule_names, pa.string()).take(pa.array(indices, pa.int32()))

    manual_match = match_manual_rule("url", manual_rules)
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    matched = pages.withColumn(
        "mined_rule",
        apply_text_udf(match_best_rule, "string", array_join(tokenize_url("url"), " ")),
    )
    return matched.withColumns(
        {
            "host": extract_host("url"),
            "path": extract_path("url"),
            "rule": manual_match["rule"],
            "verdict": coalesce(manual_match["verdict"], mined_verdict),
        }
    )
