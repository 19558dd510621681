import os
import uuid
from pathlib import Path

import pytest

from sparedock.operators import joins
from sparedock.plans import loading
from sparedock.runtime import sizing
from sparedock.runtime.session import get_session
from sparedock.sinks.store import TableStore
from tests.brute_force.data import ReferenceDataset
from tests.odd_dataset import write_edge_case_dataset


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="The data for the queries: a folder in TEST_DATA_DIR, 'empty', or a seed for the made-up set.",
    )
    parser.addoption(
        "--as-large",
        action="store_true",
        help="Plan all queries as if their input were large.",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("--data", None) or ["1"],
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(request, spark, tmp_path_factory):
    """Return the dataset selected by ``--data``, with its brute-force reference data."""
    if request.param == "empty":
        return ReferenceDataset(
            spark,
            write_edge_case_dataset(
                spark, tmp_path_factory.mktemp("empty"), empty=True
            ),
        )
    if request.param.isdigit():
        return ReferenceDataset(
            spark,
            write_edge_case_dataset(
                spark, tmp_path_factory.mktemp("odd"), seed=int(request.param)
            ),
        )
    return ReferenceDataset(spark, request.getfixturevalue("data_root") / request.param)


@pytest.fixture(scope="session")
def given(spark, data_root):
    """Return the smallest provided dataset, with its brute-force reference data."""
    return ReferenceDataset(spark, data_root / "sf0.001")


@pytest.fixture
def as_large(monkeypatch, configure):
    """Force the large-input code paths: per-table staging, with no small-input repartitioning or optional broadcasts."""
    monkeypatch.setattr(loading, "MIXED_ROWS", 0)
    monkeypatch.setattr(sizing, "SMALL_BYTES_PER_CORE", 0)
    monkeypatch.setattr(sizing, "LARGE_BYTES_PER_CORE", 0)
    monkeypatch.setattr(joins, "BROADCAST_INPUT_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def plan(capsys, configure):
    """Return a function that captures a DataFrame's physical plan as a string."""
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def get_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def writes(monkeypatch):
    """Record the table name and rows of every ``TableStore.write`` call."""
    original_write, calls = TableStore.write, []

    def spy_write(store, table, rows, **options):
        calls.append((table.name, rows))
        return original_write(store, table, rows, **options)

    monkeypatch.setattr(TableStore, "write", spy_write)
    return calls


@pytest.fixture(params=["local", "only_hadoop"])
def reached(request, spark, tmp_path):
    """Return a function that maps a path under ``tmp_path`` to a local path or a Hadoop-only (viewfs) URI."""
    mount_table = uuid.uuid4().hex
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", f"file://{tmp_path}"
    )
    root = str(tmp_path) if request.param == "local" else f"viewfs://{mount_table}/in"
    return lambda path: f"{root}/{Path(path).relative_to(tmp_path)}"
