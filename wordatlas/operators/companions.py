"""Word co-occurrence within posts, ranked by Jaccard similarity.

Words are encoded as integer IDs, and each task generates and pre-aggregates the pairs for its own
posts, so only one row of three integers is shuffled per task and distinct pair. The cost is still
the sum of the squared post lengths, but long posts are split into strips (chunks of word pairs)
that are distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    stack,
)

from wordatlas.functions.text import words
from wordatlas.operators.validation import filter_valid_posts
from wordatlas.plans.joins import SizedLookup
from wordatlas.plans.layout import repartition_for_parallelism
from wordatlas.plans.ranking import top_per_group
from wordatlas.plans.workspace import materialize

PAIRS_PER_STRIP = 20_000


def top_cooccurring_words(
    posts: DataFrame, k: int = 5, min_support: int = 3
) -> DataFrame:
    """Return each word's exact top ``k`` co-occurring words by Jaccard similarity.

    Posts are deduplicated, and each word counts once per post. Posts with the same word set are
    collapsed into one weighted row. Words in fewer than ``min_support`` posts cannot form a
    qualifying pair and are pruned first.
    """
    distinct_words = sort_array(array_distinct(words("text"))).alias("words")
    word_sets = materialize(
        filter_valid_posts(posts)
        .select("post_id", distinct_words)
        .distinct()
        .groupBy("words")
        .agg(F.min("post_id").alias("set_id"), count("*").alias("copies"))
    )
    occurrences = word_sets.select("set_id", "copies", explode("words").alias("word"))
    vocabulary = SizedLookup(
        occurrences.groupBy("word")
        .agg(F.sum("copies").alias("posts"))
        .filter(col("posts") >= min_support)
        .withColumn("number", monotonically_increasing_id())
    )
    pair_count = col("together")
    pairs = _count_pairs(vocabulary.join(occurrences, ["word"])).filter(
        pair_count >= min_support
    )
    pairs = materialize(pairs)
    for side in ("a", "b"):
        decoded = vocabulary.join(pairs.withColumnRenamed(side, "number"), ["number"])
        pairs = decoded.drop("number").withColumnsRenamed(
            {"word": side, "posts": f"{side}_posts"}
        )

    symmetric_pairs = pairs.select(
        stack(lit(2), "a", "b", "b", "a").alias("word", "companion"),
        pair_count,
        (pair_count / (col("a_posts") + col("b_posts") - pair_count)).alias("jaccard"),
    )
    top_pairs = top_per_group(
        symmetric_pairs, ["word"], [desc("jaccard"), pair_count.desc(), "companion"], k
    )
    return top_pairs.select("word", "rank", "companion", "together", "jaccard")


def _count_pairs(occurrences: DataFrame) -> DataFrame:
    """Count the posts containing each pair of word IDs ``a`` < ``b``, as ``together``.

    A strip covers a range of words in a sorted set and pairs each with all subsequent words.
    """
    word_ids = sort_array(collect_list("number")).alias("numbers")
    num_words = array_size("numbers")
    strip_width = ceil(PAIRS_PER_STRIP / num_words).cast("int")
    strips = (
        occurrences.groupBy("set_id", "copies")
        .agg(word_ids)
        .filter(num_words > 1)
        .withColumn("first", explode(sequence(lit(1), num_words - 1, strip_width)))
        .withColumn("width", strip_width)
        .select(
            "copies", "width", F.slice("numbers", "first", num_words).alias("numbers")
        )
    )
    return (
        repartition_for_parallelism(strips)
        .select("*", posexplode(F.slice("numbers", 1, "width")).alias("place", "a"))
        .select(
            "copies",
            "a",
            explode(F.slice("numbers", col("place") + 2, num_words)).alias("b"),
        )
        .groupBy("a", "b")
        .agg(F.sum("copies").alias("together"))
    )
