"""Tests for folder and archive loads: written rows, quarantine and job history. All deliveries are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from sparedock import (
    SPARES,
    InputRefused,
    LoadOptions,
    Mode,
    Target,
    catalog_from_toml,
    load_archive,
    load_folders,
    load_supplier,
    preview_sync,
    replay_quarantine,
    sync_archives,
)
from sparedock.operators.job_reports import get_latest_jobs
from tests.builders import assert_same_rows, encode_lines, line, write_files
from tests.java_archives import write_archive

DELIVERY_WITH_ERRORS = {
    "200.0001": [
        line("t200", artnr="00A-1"),
        "",
        "too short",
        line("t200", artnr="B", dlnr="0007"),
    ],
    "200.0002": [line("t200", artnr="C"), line("t200", artnr="D", price="12,50")],
    "late/200.0003": [line("t200", artnr="C"), line("t200", artnr="E")],
    "999.0001": ["no such table"],
}


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "target"), SPARES.only("t001", "t200"))


def read_article_numbers(target):
    return sorted(row.artnr for row in target.read("t200").collect())


def make_article_archive(spark, *article_numbers):
    return write_archive(
        spark,
        [
            (
                "data/200.0001",
                encode_lines(line("t200", artnr=artnr) for artnr in article_numbers),
            )
        ],
    )


def test_reload_quarantines_bad_input_and_records_job_history(target, tmp_path):
    load_supplier(
        target,
        write_files(tmp_path / "old" / "42", {"200.0001": [line("t200", artnr="OLD")]}),
    )
    job = load_supplier(
        target,
        write_files(tmp_path / "42", DELIVERY_WITH_ERRORS),
        options=LoadOptions(searchable=True),
    )

    columns = ("artnr", "artnr_raw_vectors", "price", "_job_id", "_line_no")
    price = Decimal("1.50")
    assert_same_rows(
        target.read("t200", origin=True).select(*columns),
        [("00A-1", ["a1"], price, 2, 1), ("B", ["b"], price, 2, 4)],
    )
    assert_same_rows(
        target.quarantine().select("file_path", "line_no", "kind", "reason"),
        [
            ("200.0001", 3, "rejected", "wrong_length"),
            ("200.0002", 1, "held", "invalid"),
            ("late/200.0003", 1, "held", "key_conflict"),
            ("late/200.0003", 2, "held", "key_conflict"),
            ("200.0002", 2, "invalid", "not_a_number in price"),
            ("200.0002", None, "refused_file", "invalid"),
            ("late/200.0003", None, "refused_file", "key_conflict"),
            ("999.0001", None, "refused_file", "unknown_table"),
        ],
    )
    assert (job.status, job.progress["purged"], job.progress["tables"]) == (
        "completed",
        {"t200": 1},
        {"t200": 2},
    )
    assert [error["level"] for error in job.errors] == ["error", "warning", "error"]
    history_df = get_latest_jobs(target.jobs.updates()).selectExpr(
        "job_id", "status", "error_count", "finished_at >= started_at"
    )
    assert_same_rows(history_df, [(1, "completed", 0, True), (2, "completed", 3, True)])


@pytest.mark.parametrize("flaw", ["200.0002", "999.0001"])
def test_strict_mode_fails_before_any_change(target, tmp_path, flaw):
    folder = write_files(
        tmp_path / "42",
        {name: DELIVERY_WITH_ERRORS[name] for name in ("200.0001", flaw)},
    )
    with pytest.raises(InputRefused, match=flaw):
        load_supplier(target, folder, options=LoadOptions(strict=True))
    assert target.open().number == 0
    assert target.jobs.get(1).status == "failed"


def test_top_up_inserts_only_missing_rows_and_is_idempotent(target, tmp_path):
    header = line("t001")
    files = {
        "001.0001": [header, header],
        "001.0002": [header, line("t001", marke="Other")],
        "200.0001": [line("t200", artnr="A", size=1)],
        "200.0002": [line("t200", artnr="A", size=2), line("t200", artnr="B", size=2)],
    }
    folder = write_files(tmp_path / "0042", files)
    assert load_supplier(target, folder, purge=False).progress["tables"] == {
        "t001": 3,
        "t200": 2,
    }
    assert load_supplier(target, folder, purge=False).progress["tables"] == {
        "t001": 0,
        "t200": 0,
    }
    assert_same_rows(target.read("t200").select("artnr", "size"), [("A", 1), ("B", 2)])


def test_delimiter_encoding_and_null_handling_are_configurable(target, tmp_path):
    folder = write_files(
        tmp_path / "0042", {"200.0001": 'Ä 😀||0042|"a|b"|1|2|3.456|\n'.encode()}
    )
    options = LoadOptions(encoding="utf-8", delimiter="|", empty_as_null=False)
    load_folders(target, [folder], Mode.APPEND, options=options)
    assert_same_rows(
        target.read("t200"),
        [("Ä 😀", "", "0042", "a|b", 1, 2, Decimal("3.46"), "", None)],
    )


def test_replay_inserts_valid_rows_and_is_idempotent(target, tmp_path):
    late_lines = [
        line("t200", artnr="00A-1"),
        line("t200", artnr="00A-1", size=2),
        line("t200", artnr="E", size=2),
    ]
    options = LoadOptions(searchable=True)
    load_supplier(
        target,
        write_files(tmp_path / "42", {**DELIVERY_WITH_ERRORS, "200.0004": late_lines}),
        options=options,
    )
    assert not replay_quarantine(target, job_id=7)[1].collect()

    job, report_df = replay_quarantine(target, options=options)
    actions = [
        row.action for row in report_df.orderBy("file_path", "line_no").collect()
    ]
    assert actions == [
        "inserted",
        "invalid",
        "duplicate",
        "conflict",
        "conflict",
        "duplicate",
        "inserted",
    ]
    assert (job.progress["tables"], read_article_numbers(target)) == (
        {"t200": 2},
        ["00A-1", "B", "C", "E"],
    )
    still_quarantined = [
        ("200.0002", 2, "invalid"),
        ("200.0004", 2, "held"),
        ("200.0004", 3, "held"),
    ]
    assert replay_quarantine(target)[0].progress["total_rows"] == 0
    assert_same_rows(
        target.quarantine()
        .where("file_no IS NOT NULL")
        .select("file_path", "line_no", "kind"),
        still_quarantined,
    )
    assert target.quarantine().where("kind = 'rejected'").count() == 1


@pytest.mark.parametrize("mode", [Mode.APPEND, Mode.TOP_UP])
def test_foreign_key_check_rejects_orphans_transitively(spark, tmp_path, mode):
    catalog = catalog_from_toml("""
        t100 = { columns = ["maker integer"], key = ["maker"] }
        t110 = { columns = ["model integer", "maker integer"], key = ["model"], parents = { t100 = ["maker"] } }
        t120 = { columns = ["vehicle integer", "model integer"], parents = { t110 = ["model"] } }
        """)
    target = Target(spark, str(tmp_path / "target"), catalog)
    options = LoadOptions(delimiter=";", foreign_keys=True)
    unchecked_folder = write_files(
        tmp_path / "old", {"100.0001": ["1"], "110.0001": ["90;9"]}
    )
    load_folders(
        target,
        [unchecked_folder],
        Mode.APPEND,
        options=LoadOptions(delimiter=";", strict=True),
    )
    files = {
        "100.0001": ["2"],
        "110.0001": ["10;1", "20;02", "30;"],
        "110.0002": ["40;2", "50;3", "60;3"],
        "120.0001": ["7;10", "8;90"],
        "120.0002": ["9;40"],
    }
    job = load_folders(
        target, [write_files(tmp_path / "new", files)], mode, options=options
    )
    outcomes_df = target.file_loads().where(
        f"job_id = {job.id} AND outcome <> 'loaded'"
    )
    rejected_files = [("110.0002", "orphans", 2), ("120.0002", "orphans", 1)]
    assert_same_rows(
        outcomes_df.select("file_path", "outcome", "orphans"), rejected_files
    )
    assert job.progress["tables"] == {"t100": 1, "t110": 3, "t120": 2}


def test_casts_temporal_boolean_and_numeric_values_and_rejects_invalid_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    catalog = catalog_from_toml(
        't500.columns = ["day date", "at timestamp", "on boolean", "x real", "amount numeric"]'
    )
    valid_lines = [
        "2024-02-29;2025-10-26 01:30:00.5;oFF;1.5e2;0.123456789012345678000",
        ";2025-10-26T02:30:00+02:00; Y ;;",
    ]
    errors_by_line = {
        "nonsense;;;;": "not_a_date in day",
        "2025-02-30;;;;": "not_a_date in day",
        "2025-02-01 or so;;;;": "not_a_date in day",
        ";soon;;;": "not_a_timestamp in at",
        ";;maybe;;": "not_a_boolean in on",
        ";;;NaN;": "not_a_number in x",
        ";;;1e99;": "out_of_range in x",
        ";;;;0.1234567890123456789": "out_of_range in amount",
    }
    files = {
        "500.0000": valid_lines,
        **{f"500.{number:04}": [text] for number, text in enumerate(errors_by_line, 1)},
    }
    target = Target(spark, str(tmp_path / "target"), catalog)
    load_folders(
        target,
        [write_files(tmp_path / "7", files)],
        Mode.APPEND,
        options=LoadOptions(delimiter=";"),
    )
    timestamp = datetime(2025, 10, 26, 1, 30, 0, 500_000, UTC)
    first_row = (
        date(2024, 2, 29),
        timestamp,
        False,
        150.0,
        Decimal("0.123456789012345678"),
    )
    stored_rows = [
        tuple(row.values()) for row in target.read("t500").toArrow().to_pylist()
    ]
    assert_same_rows(
        stored_rows,
        [
            first_row,
            (None, datetime(2025, 10, 26, 0, 30, tzinfo=UTC), True, None, None),
        ],
    )
    assert_same_rows(
        target.quarantine().where("kind = 'invalid'").select("line", "reason"),
        errors_by_line.items(),
    )


@pytest.mark.parametrize("declaration", ["jsonb", "numeric(50,2)"])
def test_unsupported_column_type_fails_the_load(spark, tmp_path, declaration):
    target = Target(
        spark,
        str(tmp_path / "target"),
        catalog_from_toml(f't500.columns = ["odd {declaration}"]'),
    )
    with pytest.raises(InputRefused, match="t500.odd"):
        load_folders(
            target,
            [write_files(tmp_path / "7", {})],
            Mode.APPEND,
            options=LoadOptions(delimiter=";"),
        )


def test_sync_overwrites_all_tables_and_reports_unreadable_archives(
    spark, target, tmp_path
):
    load_supplier(target, write_files(tmp_path / "7", {"001.0001": [line("t001")]}))
    archives = {
        "a.7z": make_article_archive(spark, "A"),
        "cut.7z": make_article_archive(spark, "B")[:-5],
        ".c.7z": make_article_archive(spark, "C"),
    }
    job = sync_archives(target, write_files(tmp_path / "downloads", archives))
    assert (job.status, read_article_numbers(target), target.read("t001").count()) == (
        "completed",
        ["A"],
        0,
    )
    assert_same_rows(
        target.quarantine().select("delivery", "kind"), [("cut.7z", "unreadable")]
    )
    assert job.errors[0]["file_name"] == "cut.7z"


def test_archive_load_without_loadable_data_preserves_existing_rows(
    spark, target, tmp_path
):
    archives = {
        "a.7z": make_article_archive(spark, "A"),
        "other.7z": write_archive(spark, [("999.0001", b"x")]),
    }
    downloads = write_files(tmp_path / "downloads", archives)
    load_archive(target, downloads, "a.7z")

    no_match_job = sync_archives(target, downloads, pattern="*.zip")
    assert (no_match_job.status, no_match_job.errors[0]["level"]) == (
        "completed",
        "warning",
    )
    assert sync_archives(target, downloads, pattern="other*").status == "failed"
    assert load_archive(target, downloads, "missing.7z").status == "failed"
    assert read_article_numbers(target) == ["A"]


@pytest.mark.parametrize(
    "name",
    ["../0042.7z", "0042 (2).7z", "0042.zip", "0042.7z\n", "0042_Logistics.7z", ".7z"],
)
def test_rejects_unsafe_and_logistics_archive_names(target, tmp_path, name):
    with pytest.raises(ValueError):
        load_archive(target, str(tmp_path), name)


def test_dry_run_records_job_without_modifying_tables(target, tmp_path):
    downloads = write_files(
        tmp_path / "downloads", {"b.7z": b"", "B.7z": b"never read", "c.7z": b""}
    )
    assert_same_rows(
        preview_sync(target, downloads, limit=2), [("B.7z", 1), ("b.7z", 2)]
    )
    job = target.jobs.get(1)
    assert (job.dry_run, job.status, target.open().number) == (True, "completed", 0)
