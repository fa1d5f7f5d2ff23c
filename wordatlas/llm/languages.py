"""Language identification that treats every text as a mixture of languages."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, size, struct, when

from wordatlas.llm.batches import limit_arrow_batch_size
from wordatlas.llm.columns import named, unique_column_name, with_struct_fields
from wordatlas.llm.words import iter_text_chunks
from wordatlas.plans.layout import register_module_by_value, with_column_evaluated_once
from wordatlas.plans.workspace import materialize

register_module_by_value(__name__)

UNDETERMINED = "und"
# The model uses less than a megabyte per language, regardless of the training corpus size.
MAX_LANGUAGES = 256
# Each byte bigram has its own bin. Byte 4-grams are hashed into a separate range of bins.
_PAIR_BINS = 2**16
_HASH_BITS = 17
_HASH_MULTIPLIER = 0x9E3779B1
_BINS = _PAIR_BINS + 2**_HASH_BITS
_BLANK_BINS = [0, _PAIR_BINS]
_LANGUAGES_PER_TASK = 64
_SEGMENT_BYTES = 32
_SEGMENTS_PER_STEP = 4096
# The n-grams overlap, so their summed log-likelihoods count each piece of evidence several times.
_OVERLAP = 3.0
_SMOOTHING = 0.05
_LEAST_LOG_RATIO = -12.0
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
_RESULT = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios of hashed n-grams, relative to the average language."""

    languages: tuple[str, ...]
    weights: np.ndarray


@dataclass(frozen=True)
class MixtureSpec:
    """Settings for fitting language mixtures.

    Each additional language must raise the log-likelihood by ``penalty`` plus the BIC term.
    """

    max_languages: int = 3
    penalty: float = 8.0
    iterations: int = 8


def train_languages(
    docs: DataFrame, text: str = "text", label: str = "lang"
) -> LanguageModel:
    """Train an n-gram model on all labelled rows that contain a letter, including duplicates.

    Counts are pre-aggregated in each task, so a dominant language does not become a hot key.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.select(
        named(label).cast("string"), _null_if_no_letters(named(text))
    )
    labelled_df = labelled_df.toDF("lang", "text").dropna()
    counts_df = labelled_df.mapInArrow(_count, "lang string, bin int, n long")
    counts_df = materialize(counts_df.groupBy("lang", "bin").agg(F.sum("n").alias("n")))
    languages = sorted(
        row.lang for row in counts_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has more than {MAX_LANGUAGES} values; is it the language?"
        )
    if not languages:
        return LanguageModel((), np.zeros((0, _BINS), np.float32))

    table = counts_df.toArrow()
    ngram_counts = np.zeros((len(languages), _BINS))
    lang_indices = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    ngram_counts[lang_indices, table["bin"].to_numpy()] = table["n"].to_numpy()
    lang_probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    background_probs = 0.5 * lang_probs.mean(axis=0) + 0.5 / _BINS
    weights = (
        np.log((1 - _SMOOTHING) * lang_probs / background_probs + _SMOOTHING) / _OVERLAP
    )
    return LanguageModel(tuple(languages), weights.astype(np.float32))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    spec: MixtureSpec = MixtureSpec(),
    text: str = "text",
) -> DataFrame:
    """Add ``languages`` by descending share, the top language as ``lang_pred``, and its ``score``.

    Each text is split into 32-byte segments, each assumed to be monolingual.
    Expectation-maximisation estimates the language shares, and the mixture with the best penalised
    likelihood is chosen. ``score`` is the largest share for a multilingual text, and otherwise the
    probability of the predicted language. It is capped at the fraction of the text's bigrams seen
    in training, so an unknown script scores low.

    Predictions depend only on the text, so duplicate rows get the same result. Texts are never
    truncated, and ties are broken alphabetically. A text that is null or has no letters gets
    ``und``, score 0 and no languages, as does every text if the model is empty. Empty input returns
    no rows. Existing columns with the output names are replaced, and all others pass through.
    """
    return with_struct_fields(
        docs, _predict_languages(docs.sparkSession, named(text), model, spec)
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    spec: MixtureSpec = MixtureSpec(),
    text: str = "text",
    label: str = "lang",
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``; write it to ``label``."""
    temp_col = unique_column_name(docs, "found")
    docs = with_column_evaluated_once(
        docs, temp_col, _predict_languages(docs.sparkSession, named(text), model, spec)
    )
    prediction = col(temp_col)
    accepted_df = docs.filter(
        (size(prediction.languages) > 0) & (prediction.score >= min_score)
    )
    return accepted_df.withColumn(label, prediction.lang_pred).drop(temp_col)


def _predict_languages(
    spark: SparkSession, text: Column, model: LanguageModel, spec: MixtureSpec
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(f"struct<{_RESULT}>")
    limit_arrow_batch_size(spark)
    weights = spark.sparkContext.broadcast(model.weights)
    languages = model.languages

    @arrow_udf(_RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        bigram_weights = weights.value[:, :_PAIR_BINS].max(axis=0)
        seen_bigrams = bigram_weights > bigram_weights[0]
        predictions = [
            _identify_batch(chunk, weights.value, seen_bigrams, spec)
            for chunk in iter_text_chunks(texts)
        ]
        ranked, shares, scores = (np.concatenate(part) for part in zip(*predictions))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        in_mixture = (shares > 0) & is_valid[:, None]
        labels = pa.array([*languages, UNDETERMINED])
        mixture_fields = [labels.take(ranked[in_mixture]), pa.array(shares[in_mixture])]
        mixtures = pa.ListArray.from_arrays(
            np.cumsum([0, *in_mixture.sum(axis=1)], dtype=np.int32),
            pa.StructArray.from_arrays(mixture_fields, ["lang", "share"]),
        )
        top_labels = labels.take(np.where(is_valid, ranked[:, 0], len(languages)))
        fields = [top_labels, pa.array(scores * is_valid), mixtures]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "languages"])

    return identify(_null_if_no_letters(text))


def _null_if_no_letters(text: Column) -> Column:
    return when(text.rlike(r"\p{L}"), text.cast("string"))


def _encode_segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-gram code at each byte offset, one row per segment, and segments per text.

    ASCII non-letters become zero. Texts are prefixed with three zeros so no n-gram spans two texts.
    """
    padded = [
        b"\0\0\0" + text + bytes(-(len(text) + 3) % _SEGMENT_BYTES) for text in texts
    ]
    letters = b"".join([*padded, b"\0\0\0"]).translate(_LETTERS)
    shape = len(letters) // _SEGMENT_BYTES, _SEGMENT_BYTES
    codes = np.ndarray(shape, "<u4", letters, strides=(_SEGMENT_BYTES, 1))
    return codes, np.array([len(text) // _SEGMENT_BYTES for text in padded])


def _iter_ngram_bins(
    codes: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, bigram bins and 4-gram bins for each chunk of segments."""
    for start in range(0, len(codes), _SEGMENTS_PER_STEP):
        rows = slice(start, start + _SEGMENTS_PER_STEP)
        chunk = np.ascontiguousarray(codes[rows])
        hashed = chunk * np.uint32(_HASH_MULTIPLIER) >> np.uint32(32 - _HASH_BITS)
        yield rows, (chunk & (_PAIR_BINS - 1)).astype(np.intp), (
            hashed + _PAIR_BINS
        ).astype(np.intp)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language within a partition."""

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while totals:
            lang, counts = totals.popitem()
            counts[_BLANK_BINS] = 0
            used_bins = np.flatnonzero(counts).astype(np.int32)
            columns = {
                "lang": pa.repeat(lang, len(used_bins)),
                "bin": used_bins,
                "n": counts[used_bins],
            }
            yield pa.record_batch(columns)

    totals = defaultdict(lambda: np.zeros(_BINS, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for _, bigrams, fourgrams in _iter_ngram_bins(
                    _encode_segments(chunk)[0]
                ):
                    totals[lang][:_PAIR_BINS] += np.bincount(
                        bigrams.ravel(), minlength=_PAIR_BINS
                    )
                    totals[lang] += np.bincount(fourgrams.ravel(), minlength=_BINS)
            if len(totals) >= _LANGUAGES_PER_TASK:
                yield from flush_counts()
    yield from flush_counts()


def _identify_batch(
    texts: list[bytes], weights: np.ndarray, seen_bigrams: np.ndarray, spec: MixtureSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's language indices by descending share, their shares, and its score."""
    codes, segment_counts = _encode_segments(texts)
    log_likelihoods = np.zeros((len(weights), len(codes)))
    bigram_counts = np.zeros((2, len(codes)))
    for rows, bigrams, fourgrams in _iter_ngram_bins(codes):
        for lang_ll, lang_weights in zip(log_likelihoods, weights):
            lang_ll[rows] = np.einsum(
                "ij->i", lang_weights.take(bigrams) + lang_weights.take(fourgrams)
            )
        for counts, mask in zip(
            bigram_counts, (seen_bigrams.take(bigrams), bigrams > 0)
        ):
            counts[rows] = np.einsum("ij->i", mask.view(np.uint8))
    ranked, shares, scores = _select_best_mixture(
        *_select_informative_segments(log_likelihoods, segment_counts), spec
    )
    num_seen, num_bigrams = np.add.reduceat(
        bigram_counts, np.cumsum(segment_counts) - segment_counts, axis=1
    )
    return ranked, shares, np.minimum(scores, num_seen / np.maximum(num_bigrams, 1))


def _select_informative_segments(
    log_likelihoods: np.ndarray, segment_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop segments that favour no language, keeping at least one per text.

    Return the log-likelihoods by language and segment, relative to each segment's maximum, and the
    number of segments remaining per text.
    """
    log_likelihoods = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), _LEAST_LOG_RATIO
    )
    offsets = np.cumsum(segment_counts) - segment_counts
    is_informative = log_likelihoods.any(axis=0)
    is_informative[offsets] |= ~np.logical_or.reduceat(is_informative, offsets)
    return log_likelihoods.compress(is_informative, axis=1), np.add.reduceat(
        is_informative, offsets, dtype=np.intp
    )


def _select_best_mixture(
    log_likelihoods: np.ndarray, segment_counts: np.ndarray, spec: MixtureSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit each text's top-k languages for increasing k and select by penalised log-likelihood."""
    offsets = np.cumsum(segment_counts) - segment_counts
    max_languages = min(spec.max_languages, len(log_likelihoods))
    monolingual_ll = np.add.reduceat(log_likelihoods, offsets, axis=1)
    best_ll = monolingual_ll.max(axis=0)
    scores = 1 / np.exp(monolingual_ll - best_ll).sum(axis=0)
    best_shares = (
        np.arange(len(log_likelihoods))[:, None] == monolingual_ll.argmax(axis=0)
    ).astype(float)

    likelihoods = np.exp(log_likelihoods)
    initial_shares, _ = _fit_mixture_weights(
        likelihoods, segment_counts, np.ones_like(monolingual_ll), spec.iterations
    )
    ranks = np.argsort(np.argsort(-initial_shares, axis=0, kind="stable"), axis=0)
    for k in range(2, max_languages + 1):
        shares, mixture_ll = _fit_mixture_weights(
            likelihoods,
            segment_counts,
            initial_shares * (ranks < k),
            spec.iterations // 2,
        )
        mixture_ll -= (k - 1) * (spec.penalty + 0.5 * np.log(segment_counts))
        improved = mixture_ll > best_ll
        best_ll = np.maximum(mixture_ll, best_ll)
        best_shares = np.where(improved, shares, best_shares)
        scores = np.where(improved, shares.max(axis=0), scores)
    ranked = np.argsort(-best_shares, axis=0, kind="stable")[:max_languages]
    return ranked.T, np.take_along_axis(best_shares, ranked, axis=0).T, scores


def _fit_mixture_weights(
    likelihoods: np.ndarray,
    segment_counts: np.ndarray,
    shares: np.ndarray,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation on all texts at once and return shares and log-likelihoods.

    A language with an initial share of 0 stays excluded from the mixture.
    """
    offsets = np.cumsum(segment_counts) - segment_counts
    for _ in range(max(iterations, 1)):
        joint = np.repeat(shares, segment_counts, axis=1) * likelihoods
        shares = (
            np.add.reduceat(joint / joint.sum(axis=0), offsets, axis=1) / segment_counts
        )
    marginal = (np.repeat(shares, segment_counts, axis=1) * likelihoods).sum(axis=0)
    return shares, np.add.reduceat(np.log(marginal), offsets)
