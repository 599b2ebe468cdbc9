"""Tests for building a non-vehicle warehouse from the README's pipeline spec, using synthetic invoices."""

from __future__ import annotations

from axlemart.operators.cleaning import CleaningRules
from axlemart.operators.staging import StageSpec
from axlemart.operators.star import Dimension, Fact, Measure, total
from axlemart.plans.recipe import PipelineSpec
from axlemart.plans.warehouse import Warehouse
from axlemart.sources.spec import SourceSpec
from tests.support.compare import assert_same_rows
from tests.support.odd_data import build_zip_archive

GARAGE_DIMENSION = Dimension(
    "dim_garage", "garage_key", columns=("garage",), sources=("repairs",)
)
REPAIRS_FACT = Fact(
    "fact_repairs",
    "repair_key",
    source="repairs",
    dimensions=(GARAGE_DIMENSION,),
    attributes=(),
    measures=(Measure("total_cost", total, "cost"),),
    headline="total_cost",
)
REPAIRS_RECIPE = PipelineSpec(
    sources=(SourceSpec("invoices", "zip_csv", "repairs", field_delimiter=";"),),
    rules={"repairs": CleaningRules(numbers=("cost",), nonnegative=("cost",))},
    staging={"repairs": StageSpec(columns=("garage", "cost"), keys=("garage",))},
    dimensions=(GARAGE_DIMENSION,),
    facts=(REPAIRS_FACT,),
)


def test_builds_warehouse_from_pipeline_spec_alone(spark, tmp_path):
    invoices = b"Garage;Cost\nWest;10\n west ;2.5\nEast;x\nNorth;-1\n;4\n"
    (tmp_path / "landing/invoices").mkdir(parents=True)
    (tmp_path / "landing/invoices/may.zip").write_bytes(
        build_zip_archive({"may.csv": invoices})
    )
    warehouse = Warehouse(spark, str(tmp_path), REPAIRS_RECIPE)

    assert list(warehouse.refresh(last="clean")) == ["ingest", "profile", "clean"]
    assert not (tmp_path / "curated").exists()
    assert list(warehouse.resume()) == ["model", "export"]
    assert_same_rows(warehouse.target.read("dim_garage"), [(1, "EAST"), (2, "WEST")])
    assert_same_rows(
        warehouse.target.read("fact_repairs"),
        [(1, 1, 0.0), (2, 2, 12.5), (3, None, 4.0)],
    )
