"""Index archived pages by URL and capture time using an external k-way merge sort."""

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from wordatlas.llm.columns import local_table
from wordatlas.llm.warc import (
    RECORD_FIELDS,
    RECORD_SCHEMA,
    list_archives,
    scan_archives,
)
from wordatlas.plans.layout import register_module_by_value, task_count
from wordatlas.plans.workspace import materialize

register_module_by_value(__name__)

CAPTURES_PER_RUN = 50_000
CAPTURES_PER_RANGE = 250_000
# Caps the sample size and the number of splitters. Past this limit, each range gets larger.
MAX_RANGES = 50_000
_SAMPLES_PER_RUN, _SAMPLES_PER_RANGE = 256, 16
# Archive and offset are the final tiebreakers, making every sort key unique.
_ORDER = ("url_key", "micros", "tie", "payload_digest", "archive", "offset")
_SORT_KEY = (
    "struct<url_key: string, micros: bigint, tie: bigint, payload_digest: string, "
    "archive: string, offset: bigint>"
)
_URL = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def build_capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``read_archives`` records, without payloads, as a capture history per URL.

    Captures are ordered by ``url_key``, time, page id (nulls first) and payload digest, with ties
    broken by archive and offset. ``capture_no`` is the zero-based global index in that order, and
    ``visit_no`` is the index within each URL key. ``changed`` is true for a first visit or when the
    payload differs from the previous visit. The result is empty if the folder has no archives.

    Each task builds sorted runs of bounded length as it reads. Range boundaries are sampled from
    evenly spaced keys in the runs, so a hot URL may span several ranges. Each range merges its
    slices of the runs with a loser tree, and one summary row per range provides global offsets.
    """
    runs = list_archives(spark, folder).mapInArrow(
        partial(_build_sorted_runs, CAPTURES_PER_RUN),
        f"run binary, size bigint, keys array<{_SORT_KEY}>",
    )
    runs = materialize(runs)
    splitters = _compute_range_bounds(runs)
    split_runs = partial(_split_runs, spark.sparkContext.broadcast(splitters))
    slices = runs.select("run").mapInArrow(split_runs, "range int, run binary")
    merged = slices.repartition(len(splitters) + 1, "range").groupBy("range")
    index_schema = "range int, position bigint, visit bigint, previous string"
    merged = materialize(
        merged.applyInArrow(
            _merge_slices, f"url_key string, {RECORD_SCHEMA}, {index_schema}"
        )
    )

    is_continued = col("url_key").eqNullSafe(col("open_key"))
    prev_digest = coalesce("previous", when(is_continued, col("open_digest")))
    return merged.join(broadcast(_compute_range_offsets(merged)), "range").select(
        "url_key",
        (col("position") + col("before")).alias("capture_no"),
        (col("visit") + when(is_continued, col("open_visits")).otherwise(0)).alias(
            "visit_no"
        ),
        (~prev_digest.eqNullSafe(col("payload_digest"))).alias("changed"),
        *RECORD_FIELDS,
    )


def url_key(url: str) -> str:
    """The sort-friendly form of a URL: ``http://www.Example.org/a?y&x`` is ``org,example)/a?x&y``.

    Scheme, user, ``www``, a default port and the fragment are dropped. Anything else than a URL
    with a host is only lower-cased.
    """
    if not (match := _URL.fullmatch(url := url.lower())):
        return url
    scheme, host, port, path, query = match.groups("")
    labels = host.strip(".").removeprefix("www.").split(".")
    port = "" if port == _DEFAULT_PORTS.get(scheme) else port
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(labels))}{port}){path or '/'}{query}"


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge k sorted runs with a loser tree (Knuth, volume 3), using log2(k) comparisons per item.

    Each internal node stores the run that lost its comparison. After the winning run advances,
    only the comparisons on the path from its leaf to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]
    losers = [0] * num_runs

    def precedes(a: int, b: int) -> bool:
        return heads[a] is not sentinel and (
            heads[b] is sentinel or heads[a] < heads[b]
        )

    def build_tree(node: int) -> int:
        if node >= num_runs:
            return node - num_runs
        a = build_tree(2 * node)
        b = build_tree(2 * node + 1)
        winner, losers[node] = (b, a) if precedes(b, a) else (a, b)
        return winner

    winner = build_tree(1) if num_runs else None
    while num_runs and heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        node = (winner + num_runs) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _sort_keys(run: pa.Table) -> pa.Table:
    micros = run["captured_at"].cast(pa.int64())
    tiebreaker = run["page_id"].fill_null(-(2**63))
    return (
        run.append_column("micros", micros)
        .append_column("tie", tiebreaker)
        .select(_ORDER)
    )


def _key_columns(run: pa.Table) -> list[list]:
    return [column.to_numpy().tolist() for column in _sort_keys(run).columns]


def _serialize_run(run: pa.Table) -> bytes:
    with pa.ipc.new_stream(sink := pa.BufferOutputStream(), run.schema) as writer:
        writer.write_table(run)
    return sink.getvalue().to_pybytes()


def _deserialize_run(run: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(run.as_py()).read_all()


def _build_sorted_runs(
    length: int, listing: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for records in batched((record for record, _ in scan_archives(listing)), length):
        run = pa.table(list(map(list, zip(*records))), pa.schema(RECORD_FIELDS))
        run = run.add_column(
            0, "url_key", pa.array(url_key(record.url) for record in records)
        )
        run = run.take(
            pc.sort_indices(_sort_keys(run), [(name, "ascending") for name in _ORDER])
        )
        step = math.ceil(len(run) / _SAMPLES_PER_RUN)
        keys = (
            _sort_keys(run).take(np.arange(step // 2, len(run), step)).to_struct_array()
        )
        keys = pa.ListArray.from_arrays([0, len(keys)], keys.combine_chunks())
        yield pa.record_batch(
            {"run": [_serialize_run(run)], "size": [len(run)], "keys": keys}
        )


def _compute_range_bounds(runs: DataFrame) -> list[tuple]:
    """Return boundary keys that partition the captures into ranges of roughly equal size."""
    total = runs.agg(F.sum("size")).first()[0] or 0
    num_ranges = max(
        task_count(runs.sparkSession), math.ceil(total / CAPTURES_PER_RANGE)
    )
    num_ranges = min(num_ranges, MAX_RANGES)
    rows_per_key = col("size") / F.size("keys")
    keys = runs.select(explode("keys").alias("key"), rows_per_key.alias("weight"))
    prob = least(
        col("weight") * (num_ranges * _SAMPLES_PER_RANGE / max(total, 1)), lit(1.0)
    )
    sampled_keys = keys.filter(pmod(xxhash64("key"), lit(2**32)) < prob * 2**32)
    sample = sorted(sampled_keys.select("key", col("weight") / prob).collect())
    if not sample:
        return []
    cum_weights = np.cumsum([weight for _, weight in sample])
    splits = np.searchsorted(
        cum_weights, cum_weights[-1] * np.arange(1, num_ranges) / num_ranges
    )
    return [tuple(sample[index].key) for index in np.unique(splits)]


def _split_runs(
    splitters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for run in (
        _deserialize_run(serialized) for batch in batches for serialized in batch["run"]
    ):
        keys = list(zip(*_key_columns(run)))
        bounds = [
            0,
            *(bisect_left(keys, splitter) for splitter in splitters.value),
            len(keys),
        ]
        slices = {
            n: _serialize_run(run[a:b])
            for n, (a, b) in enumerate(pairwise(bounds))
            if a < b
        }
        yield pa.record_batch(
            {"range": pa.array(slices, pa.int32()), "run": list(slices.values())}
        )


def _merge_slices(slices: pa.Table) -> pa.Table:
    """Merge the sorted slices of one range and number its captures relative to that range."""
    runs = [_deserialize_run(serialized) for serialized in slices["run"]]
    captures = pa.concat_tables(runs).combine_chunks()
    keys = list(zip(*_key_columns(captures), range(len(captures))))
    bounds = np.cumsum([0, *map(len, runs)])
    sorted_keys = merge_runs([keys[start:end] for start, end in pairwise(bounds)])
    captures = captures.take([key[-1] for key in sorted_keys])

    urls = captures["url_key"].to_numpy()
    position = np.arange(len(captures))
    is_new_url = np.concatenate([[True], urls[1:] != urls[:-1]])
    index_columns = {
        "range": pa.repeat(slices["range"][0], len(captures)),
        "position": position,
        "visit": position - np.maximum.accumulate(position * is_new_url),
        "previous": captures["payload_digest"].take(
            pa.array(position - 1, mask=is_new_url)
        ),
    }
    return pa.table(dict(zip(captures.column_names, captures.columns)) | index_columns)


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Return each range's global offset and the preceding URL's key, visit count and digest."""
    last_capture = max_by(struct("url_key", "visit", "payload_digest"), "position")
    rows = []
    offset = 0
    key = None
    visits = 0
    digest = None
    for range_id, size, last in sorted(
        merged.groupBy("range").agg(count("*"), last_capture).collect()
    ):
        rows.append((range_id, offset, key, visits, digest))
        visits = last.visit + 1 + (visits if last.url_key == key else 0)
        offset = offset + size
        key = last.url_key
        digest = last.payload_digest
    schema = "range int, before bigint, open_key string, open_visits bigint, open_digest string"
    return local_table(merged.sparkSession, rows, schema)
