"""Language identification with a bidirectional GRU over UTF-8 bytes.

Each text is split into consecutive windows. The network predicts language probabilities for every
byte, which are mean-pooled over the document. Inference is a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dinelens.llm import gru
from dinelens.llm.batches import (
    binary_array,
    counts_to_offsets,
    enumerate_runs,
    map_texts,
    struct_array,
    utf8_bytes,
)
from dinelens.llm.columns import text_or_empty, with_struct_fields
from dinelens.llm.training import balanced_sample, uniform
from dinelens.sources.storage import materialize, scratch

UNDETERMINED = "und"

_LETTER = r"\pL"
_WINDOW_BYTES = 64
_WINDOWS_AT_ONCE = 512
_WINDOWS_PER_PARTITION = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """The sorted language labels and the GRU weights. Both are empty if there were no training examples."""

    languages: tuple[str, ...] = ()
    weights: gru.Weights | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its pooled probability."""
        pooled = np.zeros((len(texts), 1 + len(self.languages)))
        for text_indices, _, probs in self._label(texts):
            np.add.at(pooled[:, 1:], text_indices, probs.sum(axis=0).T)
        pooled[~self._has_letter(texts)] = 0
        scores = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 1)
        return struct_array(
            lang_pred=self._names(pooled.argmax(axis=1)), score=scores.round(6)
        )

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        _, offsets = utf8_bytes(texts)
        label_batches = [
            1 + probs.argmax(axis=1).T[symbols != gru.PAD]
            for _, symbols, probs in self._label(texts)
        ]
        labels = (
            np.concatenate(label_batches)
            if label_batches
            else np.zeros(offsets[-1], np.intp)
        )
        labels *= np.repeat(self._has_letter(texts), np.diff(offsets))
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        span_offsets = np.searchsorted(boundaries, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = struct_array(
            start=boundaries[:-1] - text_starts,
            end=boundaries[1:] - text_starts,
            lang=self._names(labels[boundaries[:-1]]),
        )
        return pa.ListArray.from_arrays(span_offsets, spans)

    def _label(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, symbols and predicted probabilities for each batch of windows."""
        if self.weights is None:
            return
        windows, text_indices = _split_into_windows(texts)
        for start in range(0, len(text_indices), _WINDOWS_AT_ONCE):
            batch = slice(start, start + _WINDOWS_AT_ONCE)
            yield text_indices[batch], windows[batch], gru.predict_probabilities(
                self.weights, windows[batch].T
            )

    def _names(self, labels: np.ndarray) -> pa.Array:
        return pa.array([UNDETERMINED, *self.languages]).take(labels)

    @staticmethod
    def _has_letter(texts: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_documents: int = 4000,
    hidden_size: int = 16,
    epochs: int = 1,
    steps: int = 250,
    batch_size: int = 96,
    learning_rate: float = 0.03,
) -> LanguageModel:
    """Train on a sample of at most ``max_documents`` full texts, with an equal quota per language.

    Each epoch reads every window of every sampled text in a new order, oversampling underrepresented
    languages. A small sample gets extra epochs to reach ``steps`` batches in total. Spark splits and
    shuffles the windows, and the driver trains on one bounded partition at a time.

    The model depends only on the set of texts and languages. Rows with a null language or no letters
    are ignored, and duplicates count once.
    """
    labelled_df = docs.select(
        F.col(lang).cast("string").alias("label"), text_or_empty(text).alias("text")
    ).dropna()
    examples = labelled_df.where(F.col("text").rlike(_LETTER)).withColumn(
        "key", F.xxhash64("text")
    )
    with scratch():
        keys = materialize(examples.select("label", "key").distinct()).withColumn(
            "draw", uniform(F.col("key"))
        )
        sample = examples.join(
            F.broadcast(balanced_sample(keys, max_documents)), ["label", "key"]
        ).distinct()
        exploded_windows = F.posexplode(
            map_texts(F.col("text"), _window_bytes, "array<binary>")
        ).alias("place", "window")
        windows = materialize(sample.select("label", "key", exploded_windows))
        window_counts = dict(sorted(windows.groupBy("label").count().collect()))
        if not window_counts:
            return LanguageModel()
        training_df, num_rows = _order_training_windows(
            windows, window_counts, epochs, steps * batch_size
        )
        batches = map(
            _to_training_batch,
            batched(training_df.toLocalIterator(prefetchPartitions=True), batch_size),
        )
        return LanguageModel(
            tuple(window_counts),
            gru.train(
                batches,
                -(-num_rows // batch_size),
                len(window_counts),
                hidden_size,
                learning_rate,
            ),
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, the probability pooled over the full text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    is untrained. Ties go to the language that sorts first. Rows are labelled independently, so duplicates
    are preserved and an empty input produces no rows. Existing columns with these two names are replaced.
    """
    return with_struct_fields(
        docs,
        map_texts(text_or_empty(text), model.predict, "lang_pred string, score double"),
    )


def add_language_spans(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_spans``: the ``start`` and ``end`` byte offsets and ``lang`` of each span.

    The spans cover the full text. A null or empty text has no spans, and a text without letters is ``und``.
    """
    spans = map_texts(
        text_or_empty(text),
        model.spans,
        "array<struct<start long, end long, lang string>>",
    )
    return docs.withColumn("lang_spans", spans)


def _order_training_windows(
    windows: DataFrame, window_counts: dict[str, int], epochs: int, min_rows: int
) -> tuple[DataFrame, int]:
    """Return the ``window`` and ``language`` index rows, oversampled and shuffled per epoch, and the row count."""
    oversample_factors = [
        max(sum(window_counts.values()) // (len(window_counts) * count), 1)
        for count in window_counts.values()
    ]
    rows_per_epoch = int(np.dot(oversample_factors, list(window_counts.values())))
    epochs = max(epochs, -(-min_rows // rows_per_epoch))
    languages = pa.table(
        {
            "label": list(window_counts),
            "language": range(len(window_counts)),
            "copies": oversample_factors,
        }
    )
    joined_df = windows.join(
        F.broadcast(windows.sparkSession.createDataFrame(languages)), "label"
    )
    keyed_df = joined_df.selectExpr(
        "*", f"explode(sequence(0L, {epochs} * copies - 1)) as turn"
    ).selectExpr(
        "turn div copies as epoch",
        "xxhash64(label, key, place, turn) as draw",
        "language",
        "window",
    )
    partitioned_df = keyed_df.repartitionByRange(
        epochs * rows_per_epoch // _WINDOWS_PER_PARTITION + 1, "epoch", "draw"
    )
    return (
        partitioned_df.sortWithinPartitions(*keyed_df.columns).select(
            "window", "language"
        ),
        epochs * rows_per_epoch,
    )


def _to_training_batch(rows: tuple[Row, ...]) -> tuple[np.ndarray, np.ndarray]:
    windows, languages = zip(*rows)
    return _split_into_windows(pa.array(windows, pa.binary()))[0].T, np.array(languages)


def _window_bytes(texts: pa.Array) -> pa.ListArray:
    """Split each text into consecutive byte windows, without padding."""
    data, offsets = utf8_bytes(texts)
    window_counts = -(-np.diff(offsets) // _WINDOW_BYTES)
    text_indices, window_indices = enumerate_runs(window_counts)
    window_offsets = np.append(
        offsets[text_indices] + window_indices * _WINDOW_BYTES, len(data)
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(window_counts), binary_array(data, window_offsets)
    )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width byte windows and their text indices, padding the last window of each text."""
    data, offsets = utf8_bytes(texts)
    text_lengths = np.diff(offsets)
    text_indices, window_indices = enumerate_runs(-(-text_lengths // _WINDOW_BYTES))
    window_lengths = np.minimum(
        text_lengths[text_indices] - window_indices * _WINDOW_BYTES, _WINDOW_BYTES
    ).astype(np.int16)
    windows = np.full((len(text_indices), _WINDOW_BYTES), gru.PAD, np.int16)
    windows[np.arange(_WINDOW_BYTES, dtype=np.int16) < window_lengths[:, None]] = data
    return windows, text_indices
