"""Tests for fetching archives from a file share. The corrupted and stale files are synthetic."""

from hashlib import sha256

import pytest

from sparedock import SPARES, Target, describe_downloads, fetch_archives, sync_archives
from sparedock.plans import fetching
from sparedock.sources import parts
from tests.builders import assert_same_rows, encode_lines, line, write_files
from tests.java_archives import write_archive


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "target"), SPARES.only("t200"))


def read_folder_contents(folder):
    return {
        file.name: file.read_bytes()
        for file in folder.iterdir()
        if file.suffix != ".crc"
    }


def test_selected_archives_are_copied_byte_for_byte_and_can_be_loaded(
    spark, target, tmp_path, reached, monkeypatch
):
    monkeypatch.setattr(parts, "PART_BYTES", 64)
    valid_archive = write_archive(
        spark, [("200.0001", encode_lines([line("t200"), " "]))]
    )
    no_data_archive = write_archive(spark, [("a", b"")])
    selected_files = {
        "_1.7z": valid_archive,
        "cut (2).7z": valid_archive[:-1],
        "bare.7z": no_data_archive,
        "empty.7z": b"",
    }
    excluded_files = dict.fromkeys(
        [".2.7z", "3_LOGISTICS.7z", "4.7Z", "5/6.7z"], valid_archive
    )
    share_dir = write_files(tmp_path / "share", selected_files | excluded_files)
    downloads_dir = reached(
        write_files(tmp_path / "downloads", {"_1.7z": b"stale", "old.7z": b"stale"})
    )

    jobs = [fetch_archives(target, reached(share_dir), downloads_dir) for _ in range(2)]
    assert [(job.status, job.progress["archives"]) for job in jobs] == [
        ("completed", 4)
    ] * 2
    assert (
        downloaded_files := read_folder_contents(tmp_path / "downloads")
    ) == selected_files | {"old.7z": b"stale"}
    assert_same_rows(
        target.fetches(),
        [
            (job.id, name, len(selected_files[name]))
            for job in jobs
            for name in selected_files
        ],
    )
    record_counts = {"_1.7z": 1, "bare.7z": 0}
    expected = [
        (name, len(content), sha256(content).hexdigest(), record_counts.get(name))
        for name, content in downloaded_files.items()
    ]
    assert_same_rows(describe_downloads(spark, downloads_dir), expected)
    assert sync_archives(target, downloads_dir).progress["total_rows"] == 1


def test_fetch_applies_pattern_and_limit_and_warns_when_nothing_matches(
    target, tmp_path
):
    share_dir = write_files(
        tmp_path / "share", dict.fromkeys(["a2.7z", "a1.7z", "a3.7z", "0.7z"], b"x")
    )
    job = fetch_archives(target, share_dir, str(tmp_path / "downloads"), pattern="z*")
    assert (job.status, [error["level"] for error in job.errors]) == (
        "completed",
        ["warning"],
    )
    fetch_archives(
        target, share_dir, str(tmp_path / "downloads"), pattern="a*", limit=2
    )
    assert sorted(read_folder_contents(tmp_path / "downloads")) == ["a1.7z", "a2.7z"]


def test_fetch_fails_with_reason_when_share_is_missing_or_source_file_changes(
    target, tmp_path, monkeypatch
):
    downloads_dir = write_files(tmp_path / "downloads", {"a.7z": b"earlier"})
    with pytest.raises(FileNotFoundError):
        fetch_archives(target, str(tmp_path / "share"), downloads_dir)

    def simulate_concurrent_upload(archives):
        write_files(tmp_path / "share", {"a.7z": b"half and more"})
        return archives

    monkeypatch.setattr(fetching, "dealt_by_size", simulate_concurrent_upload)
    with pytest.raises(Exception, match="a.7z has changed"):
        fetch_archives(
            target, write_files(tmp_path / "share", {"a.7z": b"half"}), downloads_dir
        )
    first_job = target.jobs.get(1)
    second_job = target.jobs.get(2)
    assert (
        first_job.status == second_job.status == "failed"
        and "no folder" in first_job.message
        and "changed" in second_job.message
    )
    assert read_folder_contents(tmp_path / "downloads") == {"a.7z": b"earlier"}


def test_download_is_single_file_with_default_permissions_including_on_mounts(
    spark, target, tmp_path, reached
):
    share_dir = write_files(tmp_path / "share", {"a.7z": b"first", "b.7z": b"second"})
    fetch_archives(target, reached(share_dir), reached(tmp_path / "downloads"))
    hadoop_file_mode = (
        next((tmp_path / "target" / "jobs").glob("*.json")).stat().st_mode
    )
    actual_modes = {
        file.name: file.stat().st_mode for file in (tmp_path / "downloads").iterdir()
    }
    assert actual_modes == {"a.7z": hadoop_file_mode, "b.7z": hadoop_file_mode}
