"""Resolve paths and connected components in a logarithmic number of iterations.

Each iteration is materialized to the shared scratch directory, which keeps query plans short and
survives executor loss. Only the final result is retained.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from sparedock.operators.joins import skew_safe_join, union_all
from sparedock.operators.ordering import aggregate
from sparedock.runtime.scratch import materialize, materialize_with_metrics, work_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each iteration multiplies the path length by this factor.
_HOPS_PER_ITERATION = 4

# Approximate upper bound on the number of edges a task holds in memory.
EDGES_PER_TASK = 500_000


def resolve_paths(successors: DataFrame, scope_columns: Sequence[str]) -> DataFrame:
    """Follow each ``node``'s single ``successor`` until reaching a terminal node.

    Adds ``end``, ``hops`` and ``loops``; ``end`` and ``hops`` are null for paths that enter a cycle.
    Nodes are identified by ``scope_columns`` together with ``node``. Paths are extended by pointer
    jumping, so ten iterations cover a million hops.
    """
    with work_folder(successors.sparkSession) as work_dir:
        return materialize(_resolve_paths(successors, scope_columns, work_dir))


def _resolve_paths(
    successors: DataFrame, scope_columns: Sequence[str], work_dir: str
) -> DataFrame:
    columns = [*scope_columns, "node", "successor"]
    paths = materialize(
        successors.selectExpr(
            *columns, "successor AS end", "1L AS hops", "false AS done"
        ),
        f"{work_dir}/1",
    )
    resolved, max_hops = [], 1
    while True:
        jump_table = union_all([*resolved, paths]).selectExpr(
            *scope_columns, "node AS end", "struct(end, hops, done) AS next"
        )
        resolved.append(paths.where("done"))
        paths = paths.where("NOT done")
        for _ in range(_HOPS_PER_ITERATION - 1):
            paths = skew_safe_join(
                paths, jump_table, [*scope_columns, "end"], "left"
            ).selectExpr(
                *columns,
                "coalesce(next.end, end) AS end",
                "hops + coalesce(next.hops, 0) AS hops",
                "coalesce(next.done, true) AS done",
            )
        max_hops *= _HOPS_PER_ITERATION
        metric_exprs = (
            "count_if(NOT done) AS open",
            "max(IF(done, hops, 0)) AS longest",
        )
        paths, metrics = materialize_with_metrics(
            paths, *metric_exprs, path=f"{work_dir}/{max_hops}"
        )
        # Path lengths are contiguous, so if none reaches this iteration's limit, all unresolved paths enter cycles.
        if not metrics.get("open") or metrics["longest"] < max_hops - 1:
            break
    return union_all([*resolved, paths]).selectExpr(
        *columns,
        "IF(done, end, NULL) AS end",
        "IF(done, hops, NULL) AS hops",
        "NOT done AS loops",
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by an (``a``, ``b``) edge.

    A component is identified by one of its nodes. Each iteration partitions the edges evenly regardless
    of node degree, computes local components per partition, and contracts the graph by merging each node
    into its lowest-ranked local root under a new random ranking. This removes a constant fraction of the
    nodes per iteration.
    """
    with work_folder(edges.sparkSession) as work_dir:
        return materialize(_compute_components(edges, edges_per_task, work_dir))


def _compute_components(
    edges: DataFrame, edges_per_task: int, work_dir: str
) -> DataFrame:
    contractions = []
    node_type = edges.schema["a"].dataType.simpleString()
    while True:
        distinct_edges = (
            edges.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = materialize_with_metrics(
            distinct_edges,
            "count(*) AS edges",
            path=f"{work_dir}/edges-{len(contractions)}",
        )
        num_partitions = metrics.get("edges", 0) // edges_per_task + 1
        ranked = edges.selectExpr(
            "a",
            "b",
            *(
                f"xxhash64({len(contractions)}, {endpoint}) AS rank_{endpoint}"
                for endpoint in "ab"
            ),
        )
        partitioned = (
            ranked.repartition(1)
            if num_partitions == 1
            else ranked.repartition(num_partitions, "a", "b")
        )
        local_roots = partitioned.mapInArrow(
            _local_components, f"node {node_type}, root {node_type}, rank bigint"
        )
        if num_partitions == 1:
            break
        node_roots = aggregate(local_roots, ["node"], "min_by(root, rank) AS root")
        contractions.append(
            materialize(node_roots, f"{work_dir}/merges-{len(contractions)}")
        )
        for endpoint, other_endpoint in ("ab", "ba"):
            roots = contractions[-1].selectExpr(f"node AS {endpoint}", "root")
            edges = skew_safe_join(edges, roots, [endpoint]).selectExpr(
                f"root AS {endpoint}", other_endpoint
            )

    components = local_roots.selectExpr("node", "root AS component")
    for contraction in reversed(contractions):
        joined = skew_safe_join(
            contraction,
            components.selectExpr("node AS root", "component"),
            ["root"],
            "left",
        )
        components = joined.selectExpr("node", "coalesce(component, root) AS component")
    return components


def _local_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node of its local connected component."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    src, dst = np.argsort(rank_order)[codes].reshape(2, -1)
    roots = label_components(src, dst, len(ranks))
    nodes = endpoints.dictionary.take(rank_order)
    yield pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "rank": ranks[rank_order][roots]}
    )


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node, numbered from 0, with the smallest node connected to it by the (``src``, ``dst``) edges."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
