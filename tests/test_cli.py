"""End-to-end CLI tests, from loading a delivery to exporting it."""

import json

import pytest

from sparedock.cli import main
from tests.builders import write_files
from tests.java_archives import write_archive

CATALOG_TOML = """
[t500]
columns = ["dlnr varchar(4)", "amount integer"]
[t500.forms.only]
length = 6
fields = ["dlnr 4", "amount 2"]
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    (tmp_path / "catalog.toml").write_text(CATALOG_TOML)

    def run_command(*args):
        exit_code = main(
            [
                *args,
                "--target",
                str(tmp_path / "target"),
                "--catalog",
                str(tmp_path / "catalog.toml"),
            ]
        )
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_batch_purge_export_and_history(run, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {"7/500.0001": ["000703"], "8/500.0001": ["000804"]}
    )
    exit_code, [job] = run("batch", landing_dir)
    assert (exit_code, job["progress"]["batch_total_rows"]) == (0, 2)
    assert run("purge", "8")[1][0]["progress"]["purged"] == {"t500": 1}
    assert run("load-archive", landing_dir, "missing.7z", "--append")[0] == 1
    run("export", str(tmp_path / "export"))
    assert (
        "".join(path.read_text() for path in tmp_path.glob("export/t500/part-*"))
        == "0007\t3\n"
    )
    assert [job["status"] for job in run("jobs")[1]] == [
        "failed",
        "completed",
        "completed",
    ]
    assert [job["job_id"] for job in run("jobs", "--id", "2")[1]] == [2]


def test_fetch_sync_dump_restore_and_compact(spark, run, tmp_path):
    share_dir = write_files(
        tmp_path / "share", {"7.7z": write_archive(spark, [("500.0001", b"000703")])}
    )
    assert (
        run("fetch", share_dir, str(tmp_path / "downloads"))[1][0]["progress"][
            "archives"
        ]
        == 1
    )
    run("sync", str(tmp_path / "downloads"), "--append")
    run("dump", str(tmp_path / "dump"))
    run("purge", "7")
    assert run("restore", str(tmp_path / "dump"))[1][0]["progress"]["tables"] == {
        "t500": 1
    }
    assert run("compact")[0] == 0
    assert run("partitions")[1] == [
        {"table_name": "t500", "supplier": "0007", "row_count": 1, "write_count": 1}
    ]


def test_sync_requires_explicit_write_mode(run, tmp_path):
    with pytest.raises(SystemExit):
        run("sync", str(tmp_path))


def test_query_writes_result_as_parquet(spark, data_root, tmp_path):
    assert (
        main(
            [
                "query",
                "jobs.job_history",
                str(data_root / "sf0.01"),
                str(tmp_path / "history"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "history")).count() == 50
