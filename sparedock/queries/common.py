"""Helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparedock.catalog import SPARES, Catalog
from sparedock.functions.sql import literal
from sparedock.operators.supplier_plan import SupplierPlan
from sparedock.plans.compaction import compact_tables
from sparedock.runtime.scratch import scratch_path
from sparedock.runtime.sizing import repartition_if_small
from sparedock.sinks.target import Target
from sparedock.sources.dataset import STORED_TABLES, Dataset

# Default supplier ID for single-supplier queries.
DEFAULT_SUPPLIER = "0042"


def create_empty_target(dataset: Dataset, catalog: Catalog = SPARES) -> Target:
    return Target(dataset.spark, scratch_path(dataset.spark, "target"), catalog)


def create_stored_target(dataset: Dataset, catalog: Catalog = SPARES) -> Target:
    """Create a target initialised with the stored release of the catalog's tables."""
    paths = {
        table: dataset.path(name)
        for table, name in STORED_TABLES.items()
        if table in catalog
    }
    return create_empty_target(dataset, catalog).adopt(paths)


def create_partitioned_target(dataset: Dataset, catalog: Catalog = SPARES) -> Target:
    """Create a target with its own copy of the stored release, partitioned by supplier."""
    compact_tables(target := create_stored_target(dataset, catalog))
    return target


def read_target_rows(target: Target) -> DataFrame:
    """Return ``table_name`` and ``row_text`` for every row in the target's written tables."""
    return target.all_rows().selectExpr("table_name", "row_text")


def get_supplier_plan(dataset: Dataset) -> SupplierPlan:
    return SupplierPlan.from_listing(dataset.table("delivery_listing"))


def read_delivery_lines(dataset: Dataset, delivery: str) -> DataFrame:
    """Read one delivery's lines. They tend to be clustered in a few input splits, so may need repartitioning."""
    return repartition_if_small(
        dataset.lines().where(f"delivery = {literal(delivery)}"), share=0.02
    )
