"""Tests for table maintenance operations, including which supplier partitions they read and rewrite."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from sparedock import (
    SPARES,
    PurgeBlocked,
    Target,
    catalog_from_toml,
    compact_tables,
    insert_new_keys,
    make_searchable,
    purge_supplier,
    trim_column,
    upsert,
)
from sparedock.functions.rows import build_schema_ddl
from sparedock.plans.folders import load_supplier_lines
from sparedock.plans.purging import owned_rows, remaining_rows
from sparedock.sinks.store import ConcurrentModificationError
from sparedock.sinks.target import spec_of
from tests.builders import (
    LINES_SCHEMA,
    NOON,
    make_arrow_table,
    assert_same_rows,
    make_df,
    line,
    make_lines_df,
)

SUPPLIERS = ["0007", "0042", " 0042", "42", "AB", "a/../b"]


def make_populated_target(spark, tmp_path, rows_by_table, catalog=SPARES):
    """Create a target populated with the given rows."""
    target = Target(spark, str(tmp_path / "target"), catalog)
    version = target.open()
    for name, rows in rows_by_table.items():
        version.append(
            spec_of(catalog[name]),
            make_df(spark, rows, build_schema_ddl(catalog[name])),
        )
    version.publish()
    return target


@pytest.fixture
def target(spark, tmp_path):
    rows = [{"artnr": "0A-1", "dlnr": dlnr, "artnr_raw": "stale"} for dlnr in SUPPLIERS]
    return make_populated_target(
        spark, tmp_path, {"t200": rows}, SPARES.only("t040", "t200")
    )


def folders(target, table="t200"):
    """Map each partition to its data files that contain at least one live row."""
    rows = (
        target.open()
        .scan(spec_of(target.catalog[table]))
        .selectExpr("_partition", "input_file_name()")
        .collect()
    )
    return {
        partition: frozenset(row[1] for row in rows if row[0] == partition)
        for partition, _ in rows
    }


def corrupt_partition_files(tmp_path, pattern):
    """Corrupt the files of the matching partitions so that any job that reads them fails."""
    assert (
        files := list(
            tmp_path.glob(f"target/tables/t200/*/_partition={pattern}/*.parquet")
        )
    )
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)


def get_changed_partitions(before, after):
    return {partition for partition, _ in before.items() ^ after.items()}


@pytest.mark.parametrize(
    ("supplier_id", "gone", "partition"),
    [("42", ["0042", " 0042"], "0042"), ("AB", ["AB"], "other")],
)
def test_purge_modifies_only_the_supplier_partition(
    target, supplier_id, gone, partition
):
    before = folders(target)
    assert purge_supplier(target, supplier_id).progress["purged"] == {"t200": len(gone)}
    assert purge_supplier(target, supplier_id).progress["purged"] == {}
    assert get_changed_partitions(before, folders(target)) == {partition}
    assert_same_rows(
        target.read("t200").select("dlnr"),
        [(dlnr,) for dlnr in SUPPLIERS if dlnr not in gone],
    )


def test_purge_and_backfill_skip_small_writes_of_other_suppliers(spark, tmp_path):
    target = Target(spark, str(tmp_path / "target"), SPARES.only("t200"))
    for supplier_id in (1, 2, 3):
        lines_df = make_lines_df(
            spark, {(str(supplier_id), "200.0001"): [line("t200", dlnr=supplier_id)]}
        )
        load_supplier_lines(target, str(supplier_id), lines_df)
    before = folders(target)
    purge_supplier(target, "1")
    assert get_changed_partitions(before, folders(target)) == {"0001"}
    corrupt_partition_files(tmp_path, "000[13]")
    make_searchable(target, "2")
    assert purge_supplier(target, "2").progress["purged"] == {"t200": 1}


def test_partition_pruning_applies_to_purges_backfills_and_reads(target, plan, writes):
    def get_partition_filters(df):
        return re.search(r"PartitionFilters: (.*), PushedFilters", plan(df))[1]

    assert re.search(
        r"\(_partition#\d+ = 0042\)",
        get_partition_filters(owned_rows(target.open(), SPARES["t200"], ["42"])),
    )
    assert "NOT (_partition" in get_partition_filters(
        remaining_rows(target.open(), SPARES["t200"], ["42"])
    )
    make_searchable(target, "7")
    purge_supplier(target, "42")
    [(_, backfilled_df)] = writes
    assert re.search(r"\(_partition#\d+ = 0007\)", get_partition_filters(backfilled_df))
    assert "0042" in get_partition_filters(
        target.read("t200")
    ) and "DataFilters: []" in plan(target.read("t200"))


def test_compaction_drops_obsolete_writes_and_rewrites_mostly_obsolete_ones(target):
    for supplier_id in ("7", "7", "42", "AB"):
        make_searchable(target, supplier_id)
    rows_before = target.read("t200", origin=True).collect()
    assert compact_tables(target).progress["copied"] == {"t200": 1}
    assert compact_tables(target).progress["copied"] == {}
    assert sorted(write.rows for write in target.open().writes["t200"]) == [1, 1, 2, 2]
    assert_same_rows(target.read("t200", origin=True), rows_before)
    expected_sizes = {"0007": 1, "0042": 2, "42": 1, "other": 2}
    assert_same_rows(
        target.partition_sizes(),
        [
            ("t200", partition, row_count, 1)
            for partition, row_count in expected_sizes.items()
        ],
    )


@pytest.mark.parametrize(
    ("change", "rows_left"), [(purge_supplier, 3), (make_searchable, 5)]
)
def test_replaces_only_the_supplier_rows_in_adopted_table(
    spark, tmp_path, change, rows_left
):
    (adopted_dir := tmp_path / "größe [1] 50%+").mkdir()
    for name, suppliers in {
        "own": ["0001"],
        "shared": ["0001", "0002"],
        "others": ["0002", None],
    }.items():
        rows = [{"artnr": name, "dlnr": dlnr} for dlnr in suppliers]
        pq.write_table(
            make_arrow_table(rows, build_schema_ddl(SPARES["t200"])),
            adopted_dir / f"{name}.parquet",
        )
    target = Target(spark, str(tmp_path / "target"), SPARES.only("t200")).adopt(
        {"t200": str(adopted_dir)}
    )
    change(target, "1")
    assert_same_rows(
        target.all_rows().where("_write = ''").select("_partition"),
        [("0002",), ("0002",), ("other",)],
    )
    assert (target.read("t200").count(), len(list(adopted_dir.iterdir()))) == (
        rows_left,
        3,
    )
    assert compact_tables(target).progress["copied"] == {"t200": 3}
    assert (
        target.read("t200").count(),
        len(list(adopted_dir.iterdir())),
        target.open().adopted,
    ) == (rows_left, 3, {})


def test_adopt_rejects_hive_partitioned_table(target, tmp_path):
    (tmp_path / "hive" / "dlnr=0001").mkdir(parents=True)
    with pytest.raises(ValueError, match="names of its folders"):
        target.adopt({"t200": str(tmp_path / "hive")})


def test_adopt_fails_after_purge(target, tmp_path):
    purge_supplier(target, "42")
    with pytest.raises(ValueError, match="purged or replaced"):
        target.adopt({"t200": str(tmp_path)})


def test_large_reload_does_not_rewrite_files_of_other_suppliers(
    spark, target, as_large
):
    before = folders(target)
    files = {
        ("0042", "200.0001"): [line("t200", artnr="NEW")],
        ("0042", "040.0001"): [line("t040"), line("t040")],
    }
    job = load_supplier_lines(target, "0042", make_lines_df(spark, files))
    assert job.progress["tables"] == {"t040": 1, "t200": 1}
    assert get_changed_partitions(before, folders(target)) == {"0042"}
    assert_same_rows(
        target.read("t200").where("dlnr LIKE '%0042'").select("artnr"), [("NEW",)]
    )


def test_backfills_search_columns_for_one_supplier(target):
    before = folders(target)
    make_searchable(target, "42")
    assert get_changed_partitions(before, folders(target)) == {"0042"}
    expected = [
        (dlnr, "A1", ["a1"]) if dlnr == "0042" else (dlnr, "stale", None)
        for dlnr in SUPPLIERS
    ]
    assert_same_rows(
        target.read("t200").select("dlnr", "artnr_raw", "artnr_raw_vectors"), expected
    )


def test_upsert_keeps_latest_row_and_is_idempotent(spark, target):
    later = NOON + timedelta(hours=1)
    rows = [
        ("a", "200.0001", 1, line("t200", artnr="0A-1", size=2), later),
        ("z", "200.0002", 1, line("t200", artnr="0A-1", size=1), NOON),
        ("z", "200.0002", 2, line("t200", artnr="B", size=3), NOON),
        ("z", "200.0002", 3, line("t200", artnr="B", size="x"), later),
    ]
    before = folders(target)
    lines_df = make_df(spark, rows, LINES_SCHEMA)
    assert upsert(target, "t200", lines_df).progress["actions"] == {
        "updated": 1,
        "inserted": 1,
    }
    assert_same_rows(
        target.quarantine().select("line_no", "reason"), [(3, "not_a_number in size")]
    )
    assert upsert(target, "t200", lines_df).progress["actions"] == {"unchanged": 2}
    assert get_changed_partitions(before, folders(target)) == {"0042"}
    merged_df = (
        target.read("t200").where("dlnr = '0042'").select("artnr", "artnr_raw", "size")
    )
    assert_same_rows(merged_df, [("0A-1", "stale", 2), ("B", None, 3)])
    assert target.read("t200").count() == len(SUPPLIERS) + 1


def test_insert_new_keys_reports_duplicate_keys_within_a_file(spark, target):
    lines_df = make_lines_df(
        spark,
        {
            ("42", "200.0001"): [
                line("t200", artnr=artnr) for artnr in ("0A-1", "0A-1", "B", "B")
            ]
        },
    )
    assert insert_new_keys(target, "t200", lines_df).progress["total_rows"] == 1
    assert insert_new_keys(target, "t200", lines_df).progress["total_rows"] == 0
    assert_same_rows(
        target.quarantine().select("line_no", "kind", "reason"),
        [(3, "doubled_key", "2 rows have the key B\t0042")],
    )


def test_trim_column_reports_key_collisions(spark, tmp_path):
    rows = [
        (7, "042", "D  ", 1, "0"),
        (7, "042", "D", 1, "0"),
        (8, "042", "\tD", 1, "0"),
    ]
    target = make_populated_target(spark, tmp_path, {"t042": rows})
    before = folders(target, "t042")
    assert trim_column(target, "t042", "lkz").errors[0]["level"] == "warning"
    assert not trim_column(target, "t042", "lkz").errors
    assert get_changed_partitions(before, folders(target, "t042")) == {"7"}
    assert_same_rows(target.read("t042").select("lkz"), [("D",), ("D",), ("\tD",)])
    assert_same_rows(
        target.quarantine().select("kind", "reason"),
        [("equal_key", "2 rows have the key 7\tD\t1")],
    )


def test_purge_fails_before_any_change_if_it_would_orphan_rows(spark, tmp_path):
    catalog = catalog_from_toml("""
        t200 = { columns = ["artnr varchar(22)", "dlnr varchar(4)"], key = ["artnr"] }
        t205 = { columns = ["artnr varchar(22)", "dlnr integer"], parents = { t200 = ["artnr"] } }
        """)
    target = make_populated_target(
        spark,
        tmp_path,
        {"t200": [("A", "0001"), ("B", "0002")], "t205": [("A", 2), ("B", 2)]},
        catalog,
    )
    with pytest.raises(PurgeBlocked, match="t205"):
        purge_supplier(target, "1")
    assert target.open().number == 1
    assert purge_supplier(target, "2").progress["purged"] == {"t200": 1, "t205": 2}


def test_changes_are_isolated_until_published_and_concurrent_publish_fails(target):
    first_writer = target.open()
    second_writer = target.open()
    first_writer.clear(spec_of(SPARES["t200"]))
    assert target.read("t200").count() == len(SUPPLIERS)
    first_writer.publish()
    assert target.read("t200").count() == 0
    with pytest.raises(ConcurrentModificationError):
        second_writer.publish()
