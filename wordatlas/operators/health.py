"""Ingestion health metrics for the message stream: rejection counts and arrival lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    pmod,
    unix_micros,
)

from wordatlas.functions.clock import utc_hour
from wordatlas.functions.text import word_count
from wordatlas.operators.messages import STATUSES, parse_posts
from wordatlas.operators.validation import OK

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def ingest_health_report(messages: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Count messages by status, plus late, early and wordless ones, per arrival ``hour``."""
    status = col("status")
    lag_micros = _lag_micros()
    return (
        parse_posts(messages, "flag")
        .withColumn("wordless", (status == OK) & (word_count("text") == 0))
        .groupBy(utc_hour("arrived_at").alias("hour"))
        .agg(
            count("*").alias("messages"),
            *(count_if(status == name).alias(name) for name in STATUSES),
            count_if(lag_micros > late_seconds * 10**6).alias("late"),
            count_if(lag_micros < 0).alias("early"),
            count_if("wordless").alias("wordless"),
        )
    )


def arrival_lag_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate lag quantiles per arrival ``hour``, within ``1 / accuracy`` relative rank error."""
    lag_micros = _lag_micros()
    lag_ms = call_function("div", lag_micros - pmod(lag_micros, lit(1000)), lit(1000))
    hourly_stats = (
        parse_posts(messages)
        .groupBy(utc_hour("arrived_at").alias("hour"))
        .agg(
            count("*").alias("messages"),
            percentile_approx(lag_ms, list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
            F.max(lag_ms).alias("max_ms"),
        )
    )
    quantile_cols = (
        get("quantiles", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return hourly_stats.select("hour", "messages", *quantile_cols, "max_ms")


def _lag_micros() -> Column:
    return unix_micros("arrived_at") - unix_micros("ts")
