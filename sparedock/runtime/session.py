"""Build a SparkSession with the recommended settings for this library. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # A load generates several classes per table, which overflows the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The plan description is regenerated after every stage, and a load has hundreds of small stages.
    "spark.sql.ui.explainMode": "simple",
    # A 32 MB runtime Bloom filter has few false positives on stored keys for deliveries of up to about 30M rows.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "2g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "32000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "32000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "268435456",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": "268435456",
    # Up to this many supplier partitions, listing sequentially is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording Python call sites costs several JVM calls for every expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("sparedock").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
