"""Tests for column profiling on input too large for a single task. All input lines are synthetic."""

import re

from sparedock import SPARES
from sparedock.operators import profiling
from sparedock.runtime.sizing import core_count, input_bytes
from tests.builders import assert_same_rows, line, make_lines_df


def test_parallelism_scales_with_input_and_values_are_deduplicated_across_batches(
    spark, tmp_path, plan, configure, monkeypatch
):
    articles = [line("t200", artnr=f"Ä{n % 70}") for n in range(200)]
    files = {
        ("1", "200.0001"): articles,
        ("2", "200.0001"): articles,
        ("2", "120.0001"): [line("t120", typenr=5)],
    }
    make_lines_df(spark, files).write.parquet(f"{tmp_path}/lines")
    lines_df = spark.read.parquet(f"{tmp_path}/lines")
    catalog = SPARES.only("t120", "t200")
    single_batch_profile = profiling.profile_columns(lines_df, catalog).collect()

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(profiling, "RUN_BYTES", 1_000)
    monkeypatch.setattr(
        profiling,
        "STORED_BYTES_PER_TASK",
        input_bytes(lines_df) // (3 * core_count(lines_df)),
    )
    profile_df = profiling.profile_columns(lines_df, catalog)
    assert int(
        re.search(r"hashpartitioning\(.*value#\d+, (\d+)\)", plan(profile_df))[1]
    ) >= 3 * core_count(lines_df)
    assert_same_rows(profile_df, single_batch_profile)
    assert ("t200", "artnr", 400, 0, 0, 70, 3) in map(tuple, single_batch_profile)
