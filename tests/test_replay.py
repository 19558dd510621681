"""Tests for the tables a quarantine replay scans and the columns it materializes. All deliveries are synthetic."""

import re

from sparedock import SPARES, Target, load_supplier, replay_quarantine
from sparedock.operators import joins
from sparedock.plans import replay
from tests.builders import assert_same_rows, line, write_files


def test_replay_scans_only_tables_with_held_rows_and_avoids_sorting(
    spark, tmp_path, plan, monkeypatch
):
    target = Target(spark, str(tmp_path / "target"), SPARES.only("t120", "t200"))
    files = {
        "120.0001": [line("t120")],
        "200.0001": [line("t200", artnr=n) for n in range(5_000)],
        "200.0002": [
            line("t200", artnr=1),
            line("t200", artnr=2, size=9),
            line("t200", artnr="NEW"),
        ],
    }
    load_supplier(target, write_files(tmp_path / "42", files))
    original_materialize = replay.materialize
    calls = []

    def spy_materialize(df, *args):
        calls.append((df.columns, plan(df)))
        return original_materialize(df, *args)

    monkeypatch.setattr(replay, "materialize", spy_materialize)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_INPUT_BYTES", 0)
    _, report_df = replay_quarantine(target)
    assert_same_rows(
        report_df.select("line_no", "action"),
        [(1, "duplicate"), (2, "conflict"), (3, "inserted")],
    )
    columns, plan_text = calls[-1]
    assert (
        "_v0" not in columns
        and "tables/t200" in plan_text
        and "tables/t120" not in plan_text
    )
    assert re.search("ShuffledHashJoin .*LeftSemi", plan_text)
