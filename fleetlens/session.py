"""Build and configure a Spark session tuned for these jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance settings. Results do not depend on them or on the session time zone.
RECOMMENDED_CONF = {
    # Unlike the default INT96, this type has statistics that let time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Metrics compress so well that one megabyte on disk justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # A few kilobytes of alerts can span many days, and each day's file takes time to write.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Listing 120 daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
}

# These can only be set when a session starts.
STARTUP_CONF = {
    # A scoring cycle generates more classes than the default cache can retain for the next cycle.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Serialize overrides, or one thread could restore a value that another had set only temporarily.
_conf_lock = threading.RLock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Settings from `conf` or spark-submit override `RECOMMENDED_CONF`."""
    builder = SparkSession.builder.appName("fleetlens").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with _conf_lock:
        previous_values = {key: spark.conf.get(key, None) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
