"""Tests that jobs treat mixed writes (a few rows from many suppliers in one file) as if partitioned by supplier."""

import re

import pytest

from sparedock import SPARES, Target, make_searchable, purge_supplier
from sparedock.plans.purging import owned_rows
from sparedock.sinks.target import spec_of
from tests.builders import assert_same_rows, make_df, line, write_files

SUPPLIERS = [f"{number:04d}" for number in range(1, 21)]


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "target"), SPARES.only("t120", "t200"))


@pytest.fixture
def landing(tmp_path):
    return write_files(
        tmp_path / "landing",
        {f"{dlnr}/200.0001": [line("t200", dlnr=dlnr)] for dlnr in SUPPLIERS},
    )


def count_article_files(tmp_path):
    return len(list(tmp_path.glob("target/tables/t200/*/*/*.parquet")))


def test_purge_and_backfill_apply_to_mixed_writes_and_prune_partitioned_writes(
    spark, target, plan
):
    spec = spec_of(SPARES["t200"])
    version = target.open()
    for artnr, mixed in (("M-1", True), ("P-1", False)):
        df = make_df(
            spark,
            [(artnr, dlnr) for dlnr in ("0007", "0042", "AB", None)],
            "artnr string, dlnr string",
        )
        version.add(spec, target.write(spec, df, mixed=mixed))
    version.publish()
    plan_text = plan(owned_rows(version, SPARES["t200"], ["42"]))
    assert re.search(r"PartitionFilters: .*\(_partition#\d+ = 0042\)", plan_text)

    for supplier_id in ("42", "AB"):
        assert purge_supplier(target, supplier_id).progress["purged"] == {"t200": 2}
    make_searchable(target, "7")
    expected = [
        ("M-1", "0007", "M1"),
        ("P-1", "0007", "P1"),
        ("M-1", None, None),
        ("P-1", None, None),
    ]
    assert_same_rows(target.read("t200").select("artnr", "dlnr", "artnr_raw"), expected)
