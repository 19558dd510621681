"""Streaming tables for monitoring in-progress deliveries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sparedock.catalog import Catalog
from sparedock.operators.fixed_width import match_forms
from sparedock.operators.job_reports import (
    MERGEABLE_SCHEMA,
    to_mergeable_states,
    merge_states,
    finalize_states,
)
from sparedock.operators.ordering import aggregate
from sparedock.sinks.store import TableStore, TableVersion
from sparedock.sinks.tables import TableSpec
from sparedock.sources.records import filter_records
from sparedock.streaming.publishing import merge_partial_aggregates, start_publishing

_HOUR, _DAY = 3600, 86400
_JOBS_PER_PARTITION = 100_000

REJECT_COUNTS = TableSpec(
    "reject_counts",
    "delivery string, hour_start timestamp, record_count bigint, rejected bigint",
    partition=f"unix_seconds(hour_start) DIV {_DAY}",
)
JOB_STATES = TableSpec(
    "job_states", MERGEABLE_SCHEMA, partition=f"job_id DIV {_JOBS_PER_PARTITION}"
)


def start_reject_counts(
    store: TableStore,
    lines_df: DataFrame,
    catalog: Catalog,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain record and reject counts per delivery and UTC hour. Late lines count toward their event-time hour."""
    epoch_seconds = "unix_seconds(received_at)"
    record_counts_df = match_forms(
        filter_records(lines_df, catalog.names), catalog
    ).selectExpr(
        "delivery",
        f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {_HOUR})) AS hour_start",
        "1L AS record_count",
        "IF(reject IS NULL, 0L, 1L) AS rejected",
    )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return aggregate(
            counts_df,
            ["delivery", "hour_start"],
            "sum(record_count) AS record_count",
            "sum(rejected) AS rejected",
        )

    def process_batch(batch_df: DataFrame, version: TableVersion) -> None:
        merge_partial_aggregates(version, REJECT_COUNTS, batch_df, sum_counts)

    return start_publishing(
        record_counts_df,
        store,
        REJECT_COUNTS.name,
        [REJECT_COUNTS],
        process_batch,
        interval,
    )


def read_reject_rates(store: TableStore) -> DataFrame:
    return (
        store.open()
        .read(REJECT_COUNTS)
        .selectExpr("*", "rejected / record_count AS reject_rate")
    )


def start_job_states(
    store: TableStore, updates_df: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain the current state of each job from a stream of partial updates that may be late or duplicated."""

    def process_batch(batch_df: DataFrame, version: TableVersion) -> None:
        merge_partial_aggregates(version, JOB_STATES, batch_df, merge_states)

    return start_publishing(
        to_mergeable_states(updates_df),
        store,
        JOB_STATES.name,
        [JOB_STATES],
        process_batch,
        interval,
    )


def read_job_states(store: TableStore) -> DataFrame:
    return finalize_states(store.open().read(JOB_STATES))
