"""Toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Implements NB-SVM (Wang and Manning, 2012) with logistic loss. Each feature is the term frequency
of a hashed n-gram multiplied by its log-count ratio between toxic and non-toxic texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.llm.batches import counts_to_offsets, map_texts, struct_array
from dinelens.llm.columns import text_or_empty, with_struct_fields
from dinelens.llm.logistic import fit_logistic, sigmoid
from dinelens.llm.training import count_buckets, uniform
from dinelens.sources.storage import materialize, release

# Fibonacci hashing: an odd multiplier near 2^32 / golden ratio. The product's high bits select the bucket.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class CharNgramFeaturizer:
    """Hashes the character n-grams of lowercased, space-padded text into ``2 ** bits`` buckets.

    Term frequency saturates towards 1, as in BM25. It reaches 0.5 at a count of
    ``half_count + text_length / half_count_chars``. Length normalization is needed because a
    long enough text contains every n-gram.
    """

    orders: tuple[int, ...] = (3, 5, 7)
    bits: int = 20
    half_count: float = 2.0
    half_count_chars: float = 500.0

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets of each text and their corresponding text indices."""
        keys = self._occurrences(texts, None)
        return self._split(keys[np.diff(keys, prepend=-1) != 0])

    def frequencies(
        self, texts: pa.Array, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's buckets selected by ``mask``, ascending, with text indices and term frequencies."""
        keys, counts = np.unique(self._occurrences(texts, mask), return_counts=True)
        buckets, text_indices = self._split(keys)
        half_counts = (
            self.half_count + pc.utf8_length(texts).to_numpy() / self.half_count_chars
        )
        return buckets, text_indices, counts / (counts + half_counts[text_indices])

    def _occurrences(self, texts: pa.Array, mask: np.ndarray | None) -> np.ndarray:
        """Return one packed (text index, bucket) key per n-gram occurrence, in sorted order."""
        code_points, offsets = _normalized_code_points(texts)
        hashes, keys = code_points * _HASH_MULTIPLIER, []
        for order in range(1, max(self.orders) + 1):
            if order > 1:
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[order - 1 :]
                ) * _HASH_MULTIPLIER
            if order in self.orders:
                buckets = (hashes >> (32 - self.bits)).astype(np.intp)
                starts = (
                    np.arange(len(buckets))
                    if mask is None
                    else np.flatnonzero(mask.take(buckets))
                )
                text_indices = np.repeat(
                    np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
                )
                keys.append(
                    (text_indices << self.bits | buckets[starts])[
                        starts + order <= offsets[1:][text_indices]
                    ]
                )
        return np.sort(np.concatenate(keys))

    def _split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys & ((1 << self.bits) - 1), keys >> self.bits


@dataclass(frozen=True)
class ToxicityModel:
    """Per-bucket weights, already scaled by their log-count ratios, and an intercept in log odds."""

    grams: CharNgramFeaturizer
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    examples: DataFrame,
    featurizer: CharNgramFeaturizer = CharNgramFeaturizer(),
    min_g_statistic: float = 15.0,
    regularization: float = 0.2,
    max_entries: int = 5_000_000,
) -> ToxicityModel:
    """Train on rows of ``text`` and ``label``, where a label other than 0 or false means toxic.

    Log-count ratios are computed over all rows. A ratio is set to 0 unless its G statistic reaches
    ``min_g_statistic``, since noisy ratios would accumulate over a long text. The regression is then
    fitted on the driver, using a sample of rows capped at roughly ``max_entries`` feature values.

    Rows with a null label are dropped, null texts are treated as empty, and rows are deduplicated.
    If no ratio is significant (e.g. one class or no rows), every text scores the smoothed toxic prior.
    """
    label = (F.col("label").cast("double") != 0).cast("int").alias("label")
    train_df = materialize(
        examples.select(text_or_empty("text").alias("text"), label).dropna().distinct()
    )
    class_sizes = np.array(
        train_df.agg(
            F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
        ).first()
    )
    counts = count_buckets(train_df, featurizer.present, 1 << featurizer.bits)
    ratios = np.where(
        g_statistic(counts, class_sizes) >= min_g_statistic, log_count_ratios(counts), 0
    )
    weights = np.zeros(len(ratios), np.float32)
    intercept = np.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
    if ratios.any():
        with_draw_df = train_df.withColumn("draw", uniform(F.col("text")))
        sample_df = with_draw_df.where(
            F.col("draw") < max_entries / int(counts[:, ratios != 0].sum())
        )
        *csr_arrays, labels = _scaled_features(sample_df, featurizer, ratios)
        if 0 < labels.sum() < len(labels):
            coefficients, intercept = fit_logistic(
                *csr_arrays, labels, np.count_nonzero(ratios), regularization
            )
            weights[ratios != 0] = coefficients * ratios[ratios != 0]
    release(train_df)
    return ToxicityModel(featurizer, weights, float(intercept))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    Null or empty texts have no n-grams and are scored by the intercept alone. Long texts are not
    truncated: every n-gram contributes by its length-normalized frequency. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with these two names are overwritten.
    """
    mask = model.weights != 0

    def score_batch(texts: pa.Array) -> pa.StructArray:
        buckets, text_indices, frequencies = model.grams.frequencies(texts, mask)
        logits = model.intercept + np.bincount(
            text_indices, model.weights[buckets] * frequencies, len(texts)
        )
        scores = sigmoid(logits).round(6)
        return struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return with_struct_fields(
        docs,
        map_texts(
            text_or_empty(text),
            score_batch,
            "score double, predicted int",
            _CHUNK_BYTES,
        ),
    )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each bucket's toxic to non-toxic log-count ratio, with add-one smoothing."""
    seen = counts.any(axis=0)
    probabilities = (counts + 1) / (
        counts.sum(axis=1, keepdims=True) + max(seen.sum(), 1)
    )
    return np.log(probabilities[1] / probabilities[0]) * seen


def g_statistic(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return the G-test statistic for independence between each bucket's presence and the class."""
    statistic = np.zeros(counts.shape[1])
    for observed in (counts, class_sizes[:, None] - counts):
        expected = np.outer(
            class_sizes / max(class_sizes.sum(), 1), observed.sum(axis=0)
        )
        ratio = np.divide(
            observed, expected, out=np.ones_like(expected), where=observed > 0
        )
        statistic += 2 * (observed * np.log(ratio)).sum(axis=0)
    return statistic


def _normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the lowercased, padded texts, mapping control characters to spaces."""
    lower = pc.utf8_lower(texts)
    padded = f" {'  '.join(lower.to_pylist())} ".encode("utf-32-le")
    return np.maximum(np.frombuffer(padded, "<u4"), ord(" ")), counts_to_offsets(
        pc.utf8_length(lower).to_numpy() + 2
    )


def _scaled_features(
    df: DataFrame, featurizer: CharNgramFeaturizer, ratios: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return CSR row offsets, column indices and values, plus labels. Columns are buckets with a nonzero ratio."""
    active_buckets = np.flatnonzero(ratios)
    mask, scales = ratios != 0, ratios[active_buckets]

    def featurize(texts: pa.Array) -> pa.ListArray:
        buckets, text_indices, frequencies = featurizer.frequencies(texts, mask)
        columns = np.searchsorted(active_buckets, buckets).astype(np.int32)
        entries = struct_array(
            column=columns, value=(scales[columns] * frequencies).astype(np.float32)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), entries
        )

    features = map_texts(
        F.col("text"), featurize, "array<struct<column int, value float>>", _CHUNK_BYTES
    )
    features_df = df.select("draw", "label", features.alias("features"))
    table = (
        features_df.toArrow()
        .combine_chunks()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    offsets = counts_to_offsets(pc.list_value_length(table["features"]).to_numpy())
    return offsets, *(
        array.to_numpy()
        for array in (*pc.list_flatten(table["features"]).flatten(), table["label"])
    )
