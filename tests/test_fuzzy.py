"""Tests for the edit-distance join against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from axlemart.operators.fuzzy import LONG_NAME_THRESHOLD, fuzzy_match_names
from axlemart.operators.sets import create_local_table
from tests.support.brute_force import edit_distance
from tests.support.compare import assert_same_rows

ALPHABET = "AB -É🚗"


def add_typos(rng: random.Random, name: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.choice([0, len(name), rng.randint(0, len(name))])
        name = (
            name[:position]
            + rng.choice(["", *ALPHABET[:2]])
            + name[position + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize("max_distance", [1, 2])
def test_fuzzy_join_matches_brute_force_across_name_lengths(spark, max_distance):
    rng = random.Random(max_distance)
    lengths = [
        0,
        1,
        2,
        3,
        8,
        *range(LONG_NAME_THRESHOLD - 3, LONG_NAME_THRESHOLD + 5),
        70,
    ]
    candidates = {
        (group, "".join(rng.choices(ALPHABET, k=length)))
        for group in "xy"
        for length in lengths
    }
    names = {
        (rng.choice("xy"), add_typos(rng, name))
        for _, name in sorted(candidates)
        for _ in range(16)
    }
    pairs = [
        (group, name, candidate, edit_distance(name, candidate))
        for group, name in names
        for candidate_group, candidate in candidates
        if group == candidate_group
    ]
    input_dfs = [
        create_local_table(spark, rows, "make string, name string")
        for rows in (names, candidates)
    ]
    assert_same_rows(
        fuzzy_match_names(*input_dfs, ["make"], max_distance),
        [pair for pair in pairs if pair[3] <= max_distance],
    )
