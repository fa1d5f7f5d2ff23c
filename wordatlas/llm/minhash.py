"""Near-duplicate detection using circulant MinHash (Li and Li, 2021) with exact verification."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    max_by,
    min_by,
    struct,
)

from wordatlas.llm.batches import limit_arrow_batch_size
from wordatlas.llm.columns import (
    named,
    row_hash,
    unique_column_name,
    text_digest,
    row_struct,
)
from wordatlas.llm.groups import component_labels, with_group_aggregates
from wordatlas.llm.jaccard import (
    verify_candidate_pairs,
    find_cross_component_links,
    with_salt_buckets,
)
from wordatlas.llm.words import (
    mix64,
    tokenize_texts,
    iter_text_chunks,
    build_word_byte_table,
)
from wordatlas.plans.joins import SizedLookup
from wordatlas.plans.layout import register_module_by_value
from wordatlas.plans.workspace import materialize

register_module_by_value(__name__)

_WORD_BYTES = build_word_byte_table(b" \t\n\v\f\r")
_DIMENSION_BITS = 20
_SHINGLES_PER_STEP = 1024
_SIGNATURE_SCHEMA = "id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
_SHINGLE_SET_SCHEMA = "digest binary, shingles array<bigint>"


@dataclass(frozen=True)
class MinHashSpec:
    """MinHash LSH settings. Texts are linked at a shingle Jaccard index of ``percent`` or more.

    A pair with index J shares no band with probability about ``(1 - J**band_rows)**bands``. With
    the defaults this false negative rate is 2 in 100,000 at the threshold and 1 in 8 million at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")


def find_near_duplicates(
    docs: DataFrame,
    spec: MinHashSpec = MinHashSpec(),
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    size yields one shingle; a null, empty or blank text yields none and is never linked.
    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows
    that share an id count as one document, which can be linked through any of their texts. A row
    with a null id is never linked, has a null component and is kept. Other columns are ignored, and
    empty input returns no rows. Texts are never truncated; shingles are compared by 64-bit hashes.

    Identical shingle sets are deduplicated first. Each remaining text is then compared with one
    representative, the most central text in its LSH buckets, so a cluster of near-duplicates costs
    one comparison per member. Buckets that still span multiple components are resolved exactly by
    ``find_cross_component_links``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        named(id_col).cast("bigint").alias("id"), named(text).cast("string")
    )
    texts = texts.toDF("id", "text")
    permutations = docs.sparkSession.sparkContext.broadcast(
        draw_permutations(spec.seed)
    )
    signatures = materialize(
        texts.mapInArrow(
            partial(_minhash_batches, spec, permutations), _SIGNATURE_SCHEMA
        )
    )

    valid_signatures = signatures.filter(
        col("id").isNotNull() & (col("n_shingles") > 0)
    )
    id_bounds = [F.min("id").alias("original"), F.max("id").alias("last")]
    digests = valid_signatures.select("id", "digest")
    exact_duplicates = with_group_aggregates(
        digests, ["digest"], id_bounds, col("original") < col("last")
    )
    unique_docs = valid_signatures.groupBy("digest")
    unique_docs = unique_docs.agg(
        F.min("id").alias("id"), first("buckets").alias("buckets")
    )

    links = _find_verified_links(texts, unique_docs, spec).union(
        exact_duplicates.select("id", "original")
    )
    component = coalesce("component", "id")
    return signatures.join(
        component_labels(links, "id", "component"), "id", "left"
    ).select(
        col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    spec: MinHashSpec = MinHashSpec(),
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated, using a row hash as the tiebreaker. Rows with a
    null id are all kept. Only rows with duplicate ids go through this aggregation.
    """
    temp_col = unique_column_name(docs, "copy")
    keep_flags = find_near_duplicates(docs, spec, id_col, text).select(
        named(id_col).alias(temp_col), "kept"
    )
    id_counts = keep_flags.dropna().groupBy(temp_col, "kept").count()
    duplicate_ids = SizedLookup(
        id_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    join_condition = named(id_col) == col(temp_col)
    unique_rows = docs.join(duplicate_ids.hinted(), join_condition, "left_anti")
    if not duplicate_ids.df.filter("kept").count():
        return unique_rows

    duplicate_rows = docs.join(
        duplicate_ids.hinted().filter("kept"), join_condition, "left_semi"
    )
    min_hash_row = min_by(row_struct(docs), row_hash(docs)).alias(temp_col)
    deduplicated = duplicate_rows.groupBy(named(id_col), text_digest(named(text))).agg(
        min_hash_row
    )
    return unique_rows.union(deduplicated.select(f"{temp_col}.*"))


def _find_verified_links(
    texts: DataFrame, unique_docs: DataFrame, spec: MinHashSpec
) -> DataFrame:
    """Return verified links that give the same components as checking every candidate pair."""
    doc_buckets = unique_docs.select("id", explode("buckets").alias("bucket"))
    bucket_size = count("*").alias("crowd")
    collisions = materialize(
        with_group_aggregates(doc_buckets, ["bucket"], [bucket_size], col("crowd") > 1)
    )
    pairs = SizedLookup(with_salt_buckets(_select_representatives(collisions)))

    candidate_texts = texts.join(pairs.hinted(), "id").distinct()
    schema = f"{candidate_texts.drop('text').schema.toDDL()}, {_SHINGLE_SET_SCHEMA}"
    shingle_sets = materialize(
        candidate_texts.mapInArrow(partial(_shingle_batches, spec), schema)
    )
    labels = materialize(
        component_labels(
            verify_candidate_pairs(shingle_sets, spec.percent), "id", "component"
        )
    )
    unresolved = shingle_sets.join(
        _find_unresolved_candidates(collisions, pairs.df, labels), "id"
    )
    return labels.union(find_cross_component_links(unresolved, spec.percent))


def _select_representatives(collisions: DataFrame) -> DataFrame:
    """Map each ``id`` to the most central document in its buckets, as ``original``.

    A document's centrality is the total size of the buckets it shares with other documents.
    """
    scored = collisions.withColumn(
        "centrality", F.sum("crowd").over(Window.partitionBy("id"))
    )
    with_bucket_max = with_group_aggregates(
        scored, ["bucket"], [F.max(struct("centrality", "id")).alias("top")]
    )
    return with_bucket_max.groupBy("id").agg(F.max("top")["id"].alias("original"))


def _find_unresolved_candidates(
    collisions: DataFrame, pairs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each ``id`` and its current ``component`` from buckets that may contain more links."""
    labeled_pairs = pairs.join(labels, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    already_compared = (min_by("original", "id") == F.max("id")) | (
        max_by("original", "id") == F.min("id")
    )
    is_resolved = (F.min("component") == F.max("component")) | (
        (count("*") == 2) & already_compared
    )
    unresolved = with_group_aggregates(
        collisions.join(labeled_pairs, "id"),
        ["bucket"],
        [is_resolved.alias("settled")],
        ~col("settled"),
    )
    return unresolved.select("id", "component").distinct()


def draw_permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and the one that is circularly shifted to build signatures."""
    rng = np.random.default_rng(seed)
    initial_perm, circulant_perm = (
        rng.permutation(2**_DIMENSION_BITS).astype(np.int32) for _ in range(2)
    )
    return initial_perm, circulant_perm


def rotations(permutation: np.ndarray, num_shifts: int) -> np.ndarray:
    """Return a view whose row ``i`` holds ``permutation[(i + k) mod D]`` for ``k < num_shifts``."""
    return sliding_window_view(
        np.concatenate([permutation, permutation[: num_shifts - 1]]), num_shifts
    )


def compute_signature(
    shingles: np.ndarray, initial_perm: np.ndarray, shifted_perms: np.ndarray
) -> np.ndarray:
    """Compute the MinHash signature of a non-empty set, with one contiguous read per shingle."""
    positions = initial_perm[
        (shingles >> np.uint64(64 - _DIMENSION_BITS)).view(np.int64)
    ]
    signature = shifted_perms[positions[:_SHINGLES_PER_STEP]].min(axis=0)
    for start in range(_SHINGLES_PER_STEP, len(positions), _SHINGLES_PER_STEP):
        chunk = shifted_perms[positions[start : start + _SHINGLES_PER_STEP]]
        np.minimum(signature, chunk.min(axis=0), out=signature)
    return signature


def compute_shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = tokenize_texts(texts, _WORD_BYTES)
    multipliers = mix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | np.uint64(1)
    num_shingles = max(len(words.hashes) - shingle_size + 1, 0)
    shingles = mix64(
        sum(
            words.hashes[i : i + num_shingles] * multipliers[i]
            for i in range(shingle_size)
        )
    )
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            doc_shingles = np.sort(shingles[start : end - shingle_size + 1])
            shingle_sets.append(
                doc_shingles[
                    np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                ]
            )
        else:
            text_hash = (words.hashes[start:end] * multipliers[: end - start]).sum(
                keepdims=True
            )
            shingle_sets.append(mix64(text_hash)[: end - start])
    return shingle_sets


def _iter_shingle_chunks(
    spec: MinHashSpec, batch: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], pa.Array]]:
    offset = 0
    for chunk in iter_text_chunks(batch["text"]):
        shingle_sets = compute_shingle_sets(chunk, spec.shingle_words)
        digests = pa.array(
            [
                hashlib.sha256(doc_shingles).digest()[:16]
                for doc_shingles in shingle_sets
            ],
            pa.binary(),
        )
        yield batch.drop_columns("text").slice(
            offset, len(shingle_sets)
        ), shingle_sets, digests
        offset += len(shingle_sets)


def _minhash_batches(
    spec: MinHashSpec, permutations: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    initial_perm, circulant_perm = permutations.value
    num_hashes = spec.bands * spec.band_rows
    shifted_perms = rotations(circulant_perm, num_hashes)
    for batch in batches:
        for rows, shingle_sets, digests in _iter_shingle_chunks(spec, batch):
            signatures = np.zeros((len(shingle_sets), num_hashes), np.uint64)
            for i, doc_shingles in enumerate(shingle_sets):
                if len(doc_shingles):
                    signatures[i] = compute_signature(
                        doc_shingles, initial_perm, shifted_perms
                    )
            buckets = np.tile(
                np.arange(1, spec.bands + 1, dtype=np.uint64), len(shingle_sets)
            )
            for band_row in signatures.reshape(-1, spec.band_rows).T:
                buckets = mix64(buckets) + band_row
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "n_shingles": [len(doc_shingles) for doc_shingles in shingle_sets],
                    "digest": digests,
                    "buckets": _to_list_array(
                        buckets, [spec.bands] * len(shingle_sets)
                    ),
                }
            )


def _shingle_batches(
    spec: MinHashSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, shingle_sets, digests in _iter_shingle_chunks(spec, batch):
            shingles = _to_list_array(
                np.concatenate(shingle_sets),
                [len(doc_shingles) for doc_shingles in shingle_sets],
            )
            yield rows.append_column("digest", digests).append_column(
                "shingles", shingles
            )


def _to_list_array(values: np.ndarray, lengths: list[int]) -> pa.ListArray:
    offsets = np.cumsum([0, *lengths], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))
