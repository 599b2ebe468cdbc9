"""Tests for complaint rollup subtotals, especially distinct counts. All records are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from axlemart.operators.sets import create_local_table
from axlemart.reports.complaints import rollup
from tests.support.compare import assert_same_rows

STAGED_SCHEMA = "complaint_id bigint, make string, model string, model_year bigint, injuries double, deaths double"


def compute_subtotals(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list, {(0, None, None, None): []})
    for key, *vehicle, injuries, deaths in rows:
        for depth in range(4):
            groups[depth, *vehicle[:depth], *[None] * (3 - depth)].append(
                (key, injuries or 0.0, deaths or 0.0)
            )
    totals = []
    for group_key, group_rows in groups.items():
        ids = [key for key, _, _ in group_rows if key is not None]
        casualties = [sum((row[index] for row in group_rows), 0.0) for index in (1, 2)]
        totals.append((*group_key, len(ids), len(set(ids)), *casualties))
    return totals


def generate_skewed_rows() -> list[tuple]:
    """Generate rows with a hot key, duplicates, nulls in every column and IDs spanning makes, models and years."""
    column_values = (
        [*range(60), *[0] * 15, *[None] * 5],
        ["VELMORA", "TESSIVO", None],
        ["TARN", "TOUR", "", None],
        [2019, 2020, None],
        [0.0, 2.5, -1.0, None],
        [0.0, 1.0, None],
    )
    choose = random.Random(1).choice
    rows = [tuple(map(choose, column_values)) for _ in range(400)]
    return rows + rows[:50]


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(generate_skewed_rows(), id="mixed"),
        pytest.param([(1, "VELMORA", "TARN", 2019, 1.0, 0.0)] * 2, id="one complaint"),
        pytest.param([(None, "VELMORA", "TARN", 2019, 1.0, 0.0)], id="no ids"),
        pytest.param([(None,) * 6], id="only nulls"),
        pytest.param([], id="empty"),
    ],
)
def test_counts_distinct_complaints_per_rollup_group(spark, as_if_large, rows):
    assert_same_rows(
        rollup(create_local_table(spark, rows, STAGED_SCHEMA)), compute_subtotals(rows)
    )


def test_ids_are_not_shuffled_per_rollup_level(spark):
    plan = (
        rollup(create_local_table(spark, generate_skewed_rows(), STAGED_SCHEMA))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    post_expand_plan, _ = plan.split("Expand")
    exchanges = [line for line in post_expand_plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "complaint_id" not in exchanges[0]
