"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

Each query takes a SparkSession and the folder path. Queries that can be expressed in SQL are
followed by their DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from wordatlas.llm import minhash, pseudonyms
from wordatlas.llm.captures import build_capture_histories
from wordatlas.llm.columns import local_table
from wordatlas.llm.decontamination import find_contamination
from wordatlas.llm.embeddings import find_similar_embeddings
from wordatlas.llm.languages import identify_languages, train_languages
from wordatlas.llm.mixing import Mixture, mix_sources
from wordatlas.llm.sharding import HashRing, assign_shards
from wordatlas.llm.urls import apply_url_rules
from wordatlas.llm.warc import write_archives
from wordatlas.plans.workspace import new_folder
from wordatlas.sources.tables import table_path

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
MIXTURE_CONFIG = Mixture(
    domain_of={
        **{f"src{number}": "books" for number in range(1, 4)},
        **{f"src{number}": "news" for number in range(4, 10)},
    },
    weights={
        ("web",): 5,
        ("books",): 2,
        ("news",): 3,
        ("*", "en"): 4,
        ("*", "de"): 2,
        ("*", "es"): 2,
        ("*", "fr"): 2,
        ("*", "*", "src0"): 6,
    },
    corpus_share=0.8,
    max_epochs=2,
)
HASH_RING = HashRing(shards=8)
# The pages table has no capture timestamps, so the whole crawl uses a fixed one.
CRAWL_TIME = "2024-01-01T00:00:00Z"
PSEUDONYM_SECRET_CONF = "spark.wordatlas.pseudonym.secret"
# This key is public, so anyone can reverse its pseudonyms. It only lets the query run without setup.
DEMO_SECRET = "demonstration"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table_name))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched URLs are allowed."""
    rules = local_table(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(read_corpus_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           {_LOWER_SQL("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 80% of the corpus word count using ``MIXTURE_CONFIG``, one row per document occurrence."""
    sampled_docs = mix_sources(
        read_corpus_table(spark, folder, "documents"), MIXTURE_CONFIG
    )
    return sampled_docs.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "n_taken"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return minhash.find_near_duplicates(read_corpus_table(spark, folder, "documents"))


def _connected_components_sql(links_table: str) -> str:
    """Build the ``reach`` CTE, mapping each id to the smallest id reachable via symmetric links."""
    return f"""
walk(id, other) AS (
    SELECT a, b FROM {links_table}
    UNION SELECT l.a, w.other FROM {links_table} l JOIN walk w ON l.b = w.id WHERE w.other < l.a),
reach AS (SELECT id, least(id, min(other)) AS component FROM walk GROUP BY id)"""


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_SQL("text")}, '[^ \t-\r]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))),
{_connected_components_sql("links")}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       coalesce(component, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents d LEFT JOIN reach ON id = doc_id
"""


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.9."""
    return find_similar_embeddings(read_corpus_table(spark, folder, "embeddings"))


EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.9 END),
{_connected_components_sql("links")}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       coalesce(component, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN reach ON id = vec_id
"""


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each URL's ordered capture history."""
    archive_folder = new_folder(spark, "archives")
    pages = read_corpus_table(spark, folder, "pages")
    write_archives(pages, archive_folder, lit(CRAWL_TIME).cast("timestamp"))
    return build_capture_histories(spark, archive_folder).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "capture_no", "visit_no", "changed"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word overlap with benchmark items and its contamination flag."""
    docs = read_corpus_table(spark, folder, "documents")
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_SQL('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE len(words) > 0),
docs AS (SELECT doc_id, coalesce({_WORDS_SQL}, []) AS words FROM documents),
runs AS (
    SELECT doc_id, unnest([{{'start': i, 'run': words[i:i + size - 1]}}
                           FOR i IN range(1, len(words) - size + 2)], max_depth := 2)
    FROM docs, (SELECT DISTINCT size FROM items WHERE len(words) > 0)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(run))) AS word
    FROM runs JOIN windows USING (run))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight shards, and include its size and checksum.

    ``law`` names the balancing rule: shard row counts differ by at most one. Overflow depends on
    other rows, so the id alone cannot determine a row's assignment after a shard is added, and
    ``grown_shard`` is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(docs, HASH_RING).select(
        *docs.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% held out from language classifier training."""
    return crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of a 75% split."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = is_held_out(col("doc_id"))
    return identify_languages(docs, train_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join("languages.lang", ",").alias("languages"),
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pseudonymized text with the counts and spans of the replaced PII.

    The key is read from ``spark.wordatlas.pseudonym.secret``, falling back to a public demo key.
    """

    def count_spans(kind: str) -> Column:
        return size(F.filter("pii", lambda span: span.kind == kind)).cast("bigint")

    key = spark.conf.get(PSEUDONYM_SECRET_CONF, DEMO_SECRET)
    return pseudonyms.pseudonymize(
        read_corpus_table(spark, folder, "documents"), key
    ).select(
        "doc_id",
        "text",
        size("pii").cast("bigint").alias("n_pii"),
        *(count_spans(kind).alias(f"n_{kind}") for kind in pseudonyms.DEFAULT_KINDS),
        _format_spans(col("pii")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
