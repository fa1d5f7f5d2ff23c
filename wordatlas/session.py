"""Spark session creation and temporary configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Performance and convenience defaults. None of them affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings``, using library defaults for unset keys."""
    settings = dict(settings or {})
    # Settings from spark-submit and spark-defaults.conf are only visible after the JVM starts.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(settings.items())))
    existing_conf = SparkConf()
    defaults = {
        key: v for key, v in DEFAULT_SETTINGS.items() if not existing_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults | settings).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings within the context.

    Overrides are reference-counted per key. The original value is restored when the last thread
    using that key exits its context.
    """
    with _lock:
        for key, value in settings.items():
            ref_count, original = _active_overrides.get(
                (spark, key), (0, spark.conf.get(key, None))
            )
            _active_overrides[spark, key] = ref_count + 1, original
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            for key in settings:
                ref_count, original = _active_overrides.pop((spark, key))
                if ref_count > 1:
                    _active_overrides[spark, key] = ref_count - 1, original
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)
