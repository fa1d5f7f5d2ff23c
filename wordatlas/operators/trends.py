"""Analyze word usage over time. Each function takes tokens with a ``word`` and a ``minute``.

Tokens are first aggregated by word and period. Each word then has at most one row per period,
regardless of frequency, so its window partition is bounded by the number of periods.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    get,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from wordatlas.functions.clock import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    utc_hour_of_day,
)
from wordatlas.functions.ratios import lift_meets_threshold, smoothed_lift
from wordatlas.operators.counts import (
    MIN_FREQUENT_TOKENS,
    count_by,
    grand_total,
    sum_by,
    with_word_total,
)
from wordatlas.plans.joins import SizedLookup, lookup_join
from wordatlas.plans.products import dot_products
from wordatlas.plans.ranking import top_per_group
from wordatlas.plans.workspace import materialize

HOURS_OF_DAY = range(24)


def top_words_per_hour(tokens: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent words per hour, with their ``share`` of that hour's tokens."""
    hourly_counts = _count_hourly_words(tokens)
    top_words = top_per_group(hourly_counts, ["hour"], [desc("n"), "word"], k)
    return top_words.join(sum_by(hourly_counts, "hour", name="traffic"), "hour").select(
        period_start(col("hour"), HOUR).alias("hour"),
        "rank",
        "word",
        "n",
        (col("n") / col("traffic")).alias("share"),
    )


def trending_words(
    tokens: DataFrame, min_tokens: int = 5, min_lift: int = 4, prior_hours: int = 24
) -> DataFrame:
    """Find hours where a word's share is at least ``min_lift`` times its share in prior hours."""
    hourly_counts = _count_hourly_words(tokens)
    hour_offset, n = col("ahead"), col("n")
    traffic = (
        sum_by(hourly_counts, "hour")
        .withColumn("ahead", explode(sequence(lit(0), lit(prior_hours))))
        .groupBy((col("hour") + hour_offset).alias("hour"))
        .agg(
            F.sum(when(hour_offset == 0, n)).alias("traffic"),
            F.sum(when(hour_offset > 0, n).otherwise(0)).alias("prior_traffic"),
        )
    )
    lookback_window = (
        Window.partitionBy("word").orderBy("hour").rangeBetween(-prior_hours, 0)
    )
    candidates = hourly_counts.withColumn(
        "prior_n", F.sum(n).over(lookback_window) - n
    ).filter(n >= min_tokens)
    count_cols = n, col("traffic"), col("prior_n"), col("prior_traffic")
    return (
        lookup_join(candidates, traffic, ["hour"])
        .filter(lift_meets_threshold(min_lift, *count_cols))
        .select(
            "word",
            period_start(col("hour"), HOUR).alias("hour"),
            "n",
            "prior_n",
            smoothed_lift(*count_cols).alias("lift"),
        )
    )


def word_lifetimes(tokens: DataFrame) -> DataFrame:
    """Return each word's first, last and peak minutes, and its longest run of active minutes."""
    minute_counts = count_by(
        tokens, "word", period_number("minute", MINUTE).alias("number")
    )
    word_window = Window.partitionBy("word").orderBy("number")
    minute_number, n = col("number"), col("n")
    run_start = when(
        ~lag(minute_number).over(word_window).eqNullSafe(minute_number - 1),
        minute_number,
    )
    unbounded_window = word_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        minute_counts.withColumns(
            {"opens_run": run_start, "peak_n": F.max(n).over(unbounded_window)}
        )
        .withColumn("run", minute_number - F.max("opens_run").over(word_window) + 1)
        .groupBy("word")
        .agg(
            F.sum(n).alias("n"),
            period_start(F.min(minute_number), MINUTE).alias("first_minute"),
            period_start(F.max(minute_number), MINUTE).alias("last_minute"),
            count("*").alias("active_minutes"),
            period_start(F.min(when(n == col("peak_n"), minute_number)), MINUTE).alias(
                "peak_minute"
            ),
            F.max(n).alias("peak_n"),
            F.max("run").alias("longest_run"),
        )
    )


def hour_of_day_counts(tokens: DataFrame) -> DataFrame:
    """Return each word's token count ``n`` and ``by_hour``, an array of 24 hour-of-day counts."""
    counts = count_by(tokens, "word", utc_hour_of_day("minute").alias("hour"))
    hour_sums = (
        F.sum(when(col("hour") == h, col("n")).otherwise(0)) for h in HOURS_OF_DAY
    )
    return counts.groupBy("word").agg(
        F.sum("n").alias("n"), array(*hour_sums).alias("by_hour")
    )


def word_daily_rhythms(
    tokens: DataFrame, min_tokens: int = MIN_FREQUENT_TOKENS
) -> DataFrame:
    """Return each frequent word's ``share`` per hour of the day and its ``lift`` over all words."""
    word_counts = materialize(hour_of_day_counts(tokens))
    traffic = word_counts.agg(
        *(zeroifnull(F.sum(get("by_hour", h))) for h in HOURS_OF_DAY)
    ).first()
    baseline = lit([n / max(1, sum(traffic)) for n in traffic])
    share = col("n") / col("word_n")
    return (
        word_counts.filter(col("n") >= min_tokens)
        .withColumnRenamed("n", "word_n")
        .select("word", "word_n", posexplode("by_hour").alias("hour_of_day", "n"))
        .withColumns(
            {"share": share, "lift": try_divide(share, get(baseline, "hour_of_day"))}
        )
        .drop("word_n")
    )


def correlated_words(
    tokens: DataFrame,
    min_correlation: float = 0.6,
    min_tokens: int = MIN_FREQUENT_TOKENS,
    max_inverse_frequency: int = 5000,
) -> DataFrame:
    """Return pairs of frequent words whose hourly shares have a high Pearson ``correlation``.

    A frequent word accounts for at least ``1 / max_inverse_frequency`` of all tokens, so at most
    ``max_inverse_frequency`` words qualify. Hours in which a word is absent count as implicit zeros
    and are never materialized.
    """
    hourly_counts = _count_hourly_words(tokens)
    traffic = SizedLookup(sum_by(hourly_counts, "hour", name="traffic"))
    num_hours = traffic.count
    total_tokens = grand_total(traffic.df, "traffic")
    frequent_words = with_word_total(
        hourly_counts, max(min_tokens, total_tokens / max_inverse_frequency)
    )
    shares = materialize(
        traffic.join(frequent_words, ["hour"]).select(
            col("word").alias("vector"),
            col("hour").alias("feature"),
            (col("n") / col("traffic")).alias("value"),
        )
    )
    active_hours, value = count("*"), col("value")
    sum_sq_dev = active_hours * (
        var_pop(value) + F.pow(avg(value), 2) * (num_hours - active_hours) / num_hours
    )
    has_variance = (active_hours < num_hours) | (F.min(value) < F.max(value))
    moments = SizedLookup(
        shares.groupBy("vector")
        .agg(
            F.sum(value).alias("sum"),
            sqrt(sum_sq_dev).alias("scale"),
            has_variance.alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )
    centred_dot = col("dot") - col("sum_a") * col("sum_b") / num_hours
    return (
        dot_products(moments, shares)
        .join(moments.hinted().toDF("a", "sum_a", "scale_a"), "a")
        .join(moments.hinted().toDF("b", "sum_b", "scale_b"), "b")
        .select(
            col("a").alias("word_a"),
            col("b").alias("word_b"),
            least(centred_dot / (col("scale_a") * col("scale_b")), lit(1.0)).alias(
                "correlation"
            ),
        )
        .filter(col("correlation") >= min_correlation)
    )


def _count_hourly_words(tokens: DataFrame) -> DataFrame:
    """Count tokens per word and hour number, materializing the result for reuse."""
    return materialize(
        count_by(tokens, "word", period_number("minute", HOUR).alias("hour"))
    )
