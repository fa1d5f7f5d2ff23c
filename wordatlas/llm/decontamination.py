"""Detect and remove benchmark contamination in training text using a suffix automaton."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from wordatlas.llm.automaton import SuffixAutomaton
from wordatlas.llm.batches import limit_arrow_batch_size
from wordatlas.llm.columns import (
    let,
    named,
    row_hash,
    unique_column_name,
    text_digest,
    row_struct,
    with_struct_fields,
)
from wordatlas.llm.groups import join_on_original
from wordatlas.llm.words import (
    TokenizedTexts,
    tokenize_texts,
    iter_text_chunks,
    build_word_byte_table,
)
from wordatlas.plans.joins import SizedLookup
from wordatlas.plans.layout import register_module_by_value, with_column_evaluated_once
from wordatlas.plans.workspace import materialize

register_module_by_value(__name__)

# An automaton over this much benchmark text takes about 250 MB in each Python worker.
BYTES_PER_AUTOMATON = 2 * 2**20
_WORD_BYTES = build_word_byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_MATCHES = (
    "struct<n_words: bigint, longest_match: bigint, item_ids: array<string>, spans: array<"
    "struct<first_word: bigint, end_word: bigint, first_byte: bigint, end_byte: bigint>>, "
    "spliced: boolean>"
)


@dataclass(frozen=True)
class OverlapLimits:
    """Thresholds for benchmark overlap.

    A match is ``window`` consecutive words. A text is contaminated when the percentage of its
    words that match reaches ``percent``.
    """

    window: int = 13
    percent: int = 5

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a window has at least one word")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: OverlapLimits = OverlapLimits(),
    text: str = "text",
) -> DataFrame:
    """Annotate each row with its overlap with the ``benchmark`` items (``item_id``, ``text``).

    Text is split into words on ASCII whitespace, control characters and punctuation, with A-Z
    lowercased. An item's windows are its n-grams of ``limits.window`` words. A shorter item is a
    single window, and an item without words has none. The added columns are:

    - ``spans``: the merged window matches, as word and UTF-8 byte offsets with exclusive ends;
    - ``n_words``, ``n_hit``: the total word count and the number of words in the spans;
    - ``longest_match``: the most consecutive words matching one item, or 0 if there are no spans;
    - ``item_ids``: the distinct ids of the matched items, sorted as strings. An item with a null
      id is matched but not listed;
    - ``contaminated``: whether there are matches and they cover ``limits.percent`` of the words.

    Each row is evaluated independently on its full text, so duplicates get the same result. Null
    and empty texts have no words. An empty benchmark matches nothing, and an empty corpus returns
    no rows. Existing columns with the names above are overwritten, and all others pass through.

    With one automaton, the corpus is read once without a shuffle. A larger benchmark needs one pass
    per automaton, so ``docs`` must be deterministic. Those passes materialize their matches but not
    the texts, and the matches are joined back to the corpus once.
    """
    scanned, matches_col = _with_matches(
        docs, _broadcast_automata(benchmark, limits.window), text
    )
    matches = col(matches_col).dropFields("spliced")
    matches = matches.withField("n_hit", _count_matched_words(matches))
    matches = matches.withField(
        "contaminated", _is_contaminated(col(matches_col), limits)
    )
    return with_struct_fields(scanned, matches).drop(matches_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: OverlapLimits = OverlapLimits(),
    text: str = "text",
) -> DataFrame:
    """Drop rows that ``find_contamination`` flags as contaminated, and clean the remaining rows.

    Each span of at least ``limits.window`` words is replaced with a newline. Texts without such a
    span, including nulls, are unchanged. The output has the same columns as ``docs``.

    Removing a span makes the surrounding words adjacent, which can create a new match. Modified
    texts are therefore rescanned, and dropped if they match ``limits.window`` words of an item.
    """
    automata = _broadcast_automata(benchmark, limits.window)
    cleaned_col = unique_column_name(docs, "rest")
    scanned, matches_col = _with_matches(docs, automata, text)
    matches = col(matches_col)
    spans = F.filter(
        matches.spans, lambda s: s.end_word - s.first_word >= limits.window
    )
    filtered = scanned.where(~_is_contaminated(matches, limits) & ~matches.spliced)
    cleaned_text = when(F.size(spans) > 0, _remove_spans(named(text), spans))
    filtered = filtered.withColumn(cleaned_col, cleaned_text).drop(matches_col)
    # Only the last pass saw every span, so the other automata must still scan the cleaned text.
    if other_automata := automata[:-1]:
        scanned, matches_col = _with_matches(
            filtered, other_automata, cleaned_col, mostly_null=True
        )
        filtered = scanned.where(col(matches_col).longest_match < limits.window).drop(
            matches_col
        )
    return filtered.withColumn(text, coalesce(cleaned_col, named(text))).drop(
        cleaned_col
    )


def _count_matched_words(matches: Column) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        matches.spans, zero, lambda acc, span: acc + span.end_word - span.first_word
    )


def _is_contaminated(matches: Column, limits: OverlapLimits) -> Column:
    num_matched = _count_matched_words(matches)
    return (num_matched > 0) & (100 * num_matched >= limits.percent * matches.n_words)


def _remove_spans(text: Column, spans: Column) -> Column:
    def replace_spans(raw: Column) -> Column:
        starts = array_prepend(spans.end_byte, lit(0).cast("bigint"))
        ends = array_append(spans.first_byte, length(raw).cast("bigint"))
        parts = zip_with(
            starts, ends, lambda a, b: substring(raw, a + 1, b - a).cast("string")
        )
        return array_join(parts, "\n")

    return let(text.cast("binary"), replace_spans)


def _broadcast_automata(benchmark: DataFrame, window: int) -> list[Broadcast]:
    """Hash-partition the items into one or more bounded-size automata and broadcast them."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    items = items.where(col("text").isNotNull()).distinct()
    total_bytes = items.agg(F.sum(length("text") + 32)).first()[0] or 1
    num_shards = math.ceil(total_bytes / BYTES_PER_AUTOMATON)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    shards = (items.where(shard_id == i).collect() for i in range(num_shards))
    return [
        benchmark.sparkSession.sparkContext.broadcast(_compile_automaton(shard, window))
        for shard in shards
    ]


def _with_matches(
    docs: DataFrame, automata: list[Broadcast], text: str, mostly_null: bool = False
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a temporary column of all matches, and the name of that column.

    If ``mostly_null`` is set, the few non-null texts are materialized, not recomputed on each pass.
    """
    limit_arrow_batch_size(docs.sparkSession)
    matches_col = unique_column_name(docs, "matches")
    content = named(text).cast("string")
    *other_automata, last = automata
    if other_automata:
        texts = docs.select(content.alias("text")).dropna()
        lookup = SizedLookup(
            _find_matches(materialize(texts) if mostly_null else texts, other_automata)
        )
        rows = docs.select(row_struct(docs), text_digest(content), row_hash(docs))
        rows = rows.toDF("row", "original", "id")
        rows = (
            lookup.join(rows, ["original"], "left")
            if lookup.small
            else join_on_original(rows, lookup.df)
        )
        docs = rows.select("row.*", col("found").alias(matches_col))
    else:
        docs = docs.withColumn(matches_col, lit(None).cast(_MATCHES))
    return (
        with_column_evaluated_once(
            docs, matches_col, _make_matcher(last)(content, col(matches_col))
        ),
        matches_col,
    )


def _find_matches(texts: DataFrame, automata: list[Broadcast]) -> DataFrame:
    """Return the digest (``original``) and unmerged matches (``found``) of each matching text."""

    def run_pass(compiled: Broadcast) -> DataFrame:
        matches = _make_matcher(compiled)("text", lit(None).cast(_MATCHES))
        matched = with_column_evaluated_once(texts, "found", matches).where(
            F.size("found.spans") > 0
        )
        digest = text_digest(col("text")).alias("original")
        return materialize(matched.select(digest, "found.*").distinct())

    lists = (flatten(collect_list(name)) for name in ("item_ids", "spans"))
    matches = struct(F.max("n_words"), F.max("longest_match"), *lists, lit(False)).cast(
        _MATCHES
    )
    pass_results = reduce(DataFrame.union, map(run_pass, automata))
    return pass_results.groupBy("original").agg(matches.alias("found"))


def _compile_automaton(items: list[tuple[str | None, bytes]], window: int) -> dict:
    """Compile benchmark items into serializable ``_Scanner`` constructor arguments."""
    words = tokenize_texts([bytes(text) for _, text in items], _WORD_BYTES)
    vocabulary, word_ids = np.unique(words.hashes, return_inverse=True)
    sequences = [word_ids[start:end].tolist() for start, end in pairwise(words.bounds)]
    return {
        "automaton": vars(SuffixAutomaton.of(sequences, window)),
        "item_ids": [item_id for item_id, _ in items],
        "vocabulary": pd.Index(vocabulary),
        "neighbours": pd.Index(
            np.unique(word_ids[:-1] * len(vocabulary) + word_ids[1:])
        ),
        "window": window,
        "shortest": min(
            [window, *(len(sequence) for sequence in sequences if sequence)]
        ),
    }


def _make_matcher(compiled: Broadcast):
    @arrow_udf(_MATCHES)
    def match(texts: pa.Array, prev_matches: pa.Array) -> pa.Array:
        scanner = _Scanner(**compiled.value)
        results = [
            _load_previous_matches(result) for result in prev_matches.to_pylist()
        ]
        offset = 0
        for chunk in iter_text_chunks(texts):
            scanner.update(
                results[offset : offset + len(chunk)],
                tokenize_texts(chunk, _WORD_BYTES),
            )
            offset += len(chunk)
        return pa.array(results, prev_matches.type)

    return match


class _Scanner:
    """Match tokenized texts against the suffix automaton of one benchmark shard."""

    def __init__(
        self,
        automaton: dict,
        item_ids: list[str | None],
        vocabulary: pd.Index,
        neighbours: pd.Index,
        window: int,
        shortest: int,
    ):
        self.automaton = SuffixAutomaton(**automaton)
        self.item_ids = item_ids
        self.window = window
        self.shortest = shortest
        self.vocabulary = vocabulary
        self.neighbours = neighbours

    def update(self, results: list[dict], words: TokenizedTexts) -> None:
        """Merge the matches found in ``words`` into the per-text ``results`` in place."""
        for result, count in zip(results, np.diff(words.bounds).tolist()):
            result["n_words"] = count
        word_ids = self.vocabulary.get_indexer(words.hashes)
        segments_by_row: dict[int, list[tuple[int, int]]] = {}
        for row, start, end in self._stretches(word_ids, words.bounds):
            segments_by_row.setdefault(row, []).append((start, end))
        for row, segments in segments_by_row.items():
            ranges, item_ids, longest = self._stream(word_ids, segments)
            if ranges:
                word_base, byte_base = words.bounds[row], words.origins[row]
                spans = [
                    (
                        a - word_base,
                        b - word_base,
                        words.starts[a] - byte_base,
                        words.ends[b - 1] - byte_base,
                    )
                    for a, b in ranges
                ]
                _merge_matches(results[row], spans, item_ids, longest)
        for result, (start, end) in zip(results, pairwise(words.bounds.tolist())):
            result["spliced"] = self._spliced(word_ids[start:end], result["spans"])

    def _spliced(self, word_ids: np.ndarray, spans: list[dict]) -> bool:
        """Check if removing spans of at least ``window`` words creates a new full-window match."""
        span_indices = (
            np.arange(span["first_word"], span["end_word"]) for span in spans
        )
        to_remove = [indices for indices in span_indices if len(indices) >= self.window]
        if not to_remove:
            return False
        remaining = np.delete(word_ids, np.concatenate(to_remove))
        segments = [
            segment[1:]
            for segment in self._stretches(remaining, np.array([0, len(remaining)]))
        ]
        *_, longest = self._stream(remaining, segments)
        return longest >= self.window

    def _stretches(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return ``(row, start, end)`` for each candidate segment long enough to contain a window.

        A match cannot span a bigram that appears in no benchmark item, so the automaton can restart
        there. This prefilter lets it skip most words.
        """
        in_vocab = word_ids >= 0
        bigram_starts = np.flatnonzero(in_vocab[:-1] & in_vocab[1:])
        bigram_ids = (
            word_ids[bigram_starts] * len(self.vocabulary) + word_ids[bigram_starts + 1]
        )
        is_boundary = np.ones(len(word_ids) + 1, bool)
        is_boundary[bigram_starts[self.neighbours.get_indexer(bigram_ids) >= 0] + 1] = (
            False
        )
        is_boundary[bounds] = True
        splits = np.flatnonzero(is_boundary)
        candidates = np.flatnonzero(
            (np.diff(splits) >= self.shortest) & in_vocab[splits[:-1]]
        )
        rows = np.searchsorted(bounds, splits[candidates], side="right") - 1
        return zip(
            rows.tolist(), splits[candidates].tolist(), splits[candidates + 1].tolist()
        )

    def _stream(
        self, word_ids: np.ndarray, segments: list[tuple[int, int]]
    ) -> tuple[list[tuple[int, int]], set[str], int]:
        """Return the matched word ranges, their item ids and the length of the longest match."""
        automaton = self.automaton
        ranges = []
        windows = set()
        longest = 0
        for segment_start, segment_end in segments:
            matches = automaton.longest_matches(
                word_ids[segment_start:segment_end].tolist()
            )
            for end, (state, match_length) in enumerate(matches, segment_start + 1):
                if match_length < self.shortest:
                    continue
                for state_id, size in automaton.windows_ending(state, match_length):
                    windows.add((state_id, size))
                    longest = max(longest, match_length)
                    start = end - size
                    while ranges and ranges[-1][1] >= start:
                        start = min(start, ranges.pop()[0])
                    ranges.append((start, end))
        item_indices = set().union(
            *(automaton.windows[state_id][size] for state_id, size in windows)
        )
        item_ids = {self.item_ids[index] for index in item_indices}
        return ranges, item_ids - {None}, longest


def _load_previous_matches(prev_matches: dict | None) -> dict:
    """Return a text's merged matches from previous passes, or an empty result if there are none."""
    if not prev_matches:
        return {"longest_match": 0, "item_ids": [], "spans": []}
    _merge_matches(prev_matches, [], set(), 0)
    return prev_matches


def _merge_matches(
    result: dict, spans: list[tuple], item_ids: set[str], longest: int
) -> None:
    """Merge one pass's matches for a text into its accumulated ``result`` in place."""
    merged: list[dict] = []
    all_spans = result["spans"] + [dict(zip(_SPAN_FIELDS, span)) for span in spans]
    for span in sorted(all_spans, key=lambda span: span["first_word"]):
        if not merged or span["first_word"] > merged[-1]["end_word"]:
            merged.append(span)
        elif span["end_word"] > merged[-1]["end_word"]:
            merged[-1] |= {"end_word": span["end_word"], "end_byte": span["end_byte"]}
    result["spans"] = merged
    result["item_ids"] = sorted(item_ids.union(result["item_ids"]))
    result["longest_match"] = max(longest, result["longest_match"])
