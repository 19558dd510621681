"""Tests for the physical plan properties that determine performance at scale."""

import re
from types import SimpleNamespace

import pytest

from sparedock import SPARES, LoadOptions
from sparedock.operators.file_outcomes import NumberedFiles, first_file_per_key
from sparedock.operators.integrity import union_stored_keys
from sparedock.operators.joins import skew_safe_join
from sparedock.operators.ordering import aggregate
from sparedock.operators.search import lookup_term
from sparedock.operators.staging import StagedLines
from sparedock.queries import catalogue, discovery, parsing, quality
from sparedock.runtime.scratch import scratch_root
from sparedock.sources.dataset import Dataset

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def folder(data_root, as_large):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        parsing.parse_cross_references,
        parsing.parse_position_map,
        parsing.derive_composite_keys,
        quality.value_violations,
    ],
)
def test_parsing_uses_single_scan_without_shuffle_or_python_udfs(
    spark, folder, plan, query
):
    plan_text = plan(query(spark, folder))
    assert plan_text.count("FileScan") == 1
    assert not re.search("Exchange|Python|Arrow", plan_text)


def test_predicate_pushdown_and_column_pruning(spark, folder, plan):
    assert "StringContains(file_path,209.)" in plan(
        parsing.parse_barcodes(spark, folder)
    )
    assert "ReadSchema: struct<delivery:string,file_path:string>" in plan(
        discovery.discovery_summary(spark, folder)
    )
    assert "In(delivery, [" in plan(quality.foreign_supplier_rows(spark, folder))
    assert "EqualTo(token,a12)" in plan(
        lookup_term(catalogue.build_search_index(spark, folder), " 0A-1.2")
    )


def test_file_validation_shuffles_keys_once_without_sorting(spark, data_root, plan):
    dataset = Dataset(spark, str(data_root / "sf0.001"))
    staged = StagedLines.write(LoadOptions().classify(dataset.lines(), SPARES), SPARES)
    files = NumberedFiles.of(staged)
    first_files_df = first_file_per_key(
        files.number(staged.keyed_lines()), union_stored_keys(dataset.stored(), SPARES)
    )
    plan_text = plan(files.outcomes(first_files_df))
    assert (
        re.search(r"HashAggregate\(keys=\[row_key.*partial_min\(file_no", plan_text)
        and "Sort" not in plan_text
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*(row|repeat)_key", plan_text))
        == 1
    )


def test_primary_key_violations_use_two_shuffles_and_no_join(spark, folder, plan):
    plan_text = plan(quality.primary_key_violations(spark, folder))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*row_key", plan_text)) == 2
        and "Join" not in plan_text
    )


def test_sampling_applies_group_limit_before_shuffle(spark, folder, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan(discovery.sample_records(spark, folder))
    )


@pytest.mark.parametrize(
    "options",
    [LoadOptions(), LoadOptions(empty_as_null=False), LoadOptions(delimiter=";")],
)
def test_parser_codegen_stays_below_jit_limit(spark, folder, plan, configure, options):
    configure({"spark.sql.adaptive.enabled": "false"})
    plan_text = plan(
        options.classify(Dataset(spark, folder).lines(arrival=True), SPARES), "codegen"
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", plan_text)))
        < JIT_LIMIT_BYTES
    )


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark, plan, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 20 = 0, id, -1) AS key", "xxhash64(id) AS payload"
    )
    counts_df = aggregate(skewed_df, ["key"], "count(*) AS size")
    joined_df = aggregate(
        skew_safe_join(skewed_df, counts_df, ["key"], "left"),
        ["key"],
        "max(payload % size)",
    )
    joined_df.collect()
    assert "skew=true" in plan(joined_df)


def test_cluster_requires_shared_scratch_directory():
    def make_fake_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        scratch_root(
            make_fake_session({"spark.checkpoint.dir": "hdfs://shared/scratch/"})
        )
        == "hdfs://shared/scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(make_fake_session({}))
