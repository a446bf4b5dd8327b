"""A text quality classifier using two zstandard dictionaries, trained on good and on bad text.

A text compresses better with the dictionary of its own class. Texts are compressed in windows,
since a long text would otherwise soon match its own earlier content instead of the dictionary.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, exp, pmod, xxhash64

from cartstrata.llm.batches import make_batched_udf, to_struct_array, sanitize_text
from cartstrata.llm.sampling import sample_per_label
from cartstrata.operators.joins import join_on
from cartstrata.sources.scratch import materialize

_BAD, _GOOD = 0, 1
_WINDOW_BYTES = 512
# Cap the training windows per text so that a few long texts cannot dominate a dictionary.
_WINDOWS_PER_TEXT = 8
# Windows that compress below this ratio on their own add no signal and waste dictionary space.
_MIN_TRAINING_RATIO = 0.3
_DICTIONARY_BYTES = 2**17
_COMPRESSION_LEVEL = 5
# Size of the frame and block headers, which carry no information about the text.
_FRAME_OVERHEAD_BYTES = 9
_RIDGE_PENALTY = 0.03


@dataclass(frozen=True)
class CompressionClassifier:
    """The (bad, good) dictionaries and the logistic coefficients that calibrate the score."""

    dictionaries: tuple[bytes, bytes]
    difference_weight: float
    ratio_weight: float
    intercept: float

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability that the full text is good.

        Null text is treated as empty, and empty text is scored with a compressed size of zero. The
        score depends only on the text, so duplicate rows get the same score.
        """
        features = _compression_features(docs, self.dictionaries, text_column)
        log_odds = (
            self.difference_weight * features["difference"]
            + self.ratio_weight * features["ratio"]
            + self.intercept
        )
        return docs.withColumn("score", 1 / (1 + exp(-log_odds)))


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 2000,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> CompressionClassifier:
    """Fit a classifier on about ``rows_per_label`` texts for each label, 1 (good) and 0 (bad).

    The score is calibrated on two folds, each compressed with dictionaries trained on the other;
    duplicate texts fall in the same fold. The intercept is then adjusted to the class prior of the
    full label set. Null ids and other labels are ignored, and an id counts once per distinct label.
    With no labels, every score is 0.5.
    """
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    labels = labels.filter(col("label").isin(_BAD, _GOOD)).distinct()
    labels = materialize(join_on(labels, texts.select("id"), ["id"], "semi"))
    label_counts = dict(labels.groupBy("label").count().collect())
    # The expected sample size is twice ``rows_per_label``; the limit adds a hard upper bound.
    sampled_labels = sample_per_label(
        labels, "label", label_counts, "id", rows_per_label
    )
    sampled_labels = sampled_labels.limit(4 * rows_per_label)
    sample = materialize(
        texts.join(broadcast(sampled_labels), "id").dropDuplicates(["id", "label"])
    )

    folds = [
        sample.filter(pmod(xxhash64("text"), 2) == fold_index) for fold_index in (0, 1)
    ]
    windows = [_sample_windows(fold) for fold in folds]
    calibration_rows = []
    for fold, training_windows in zip(folds, reversed(windows)):
        features = _compression_features(
            fold, _train_dictionaries(training_windows), "text"
        )
        calibration_rows += fold.select(
            features["difference"], features["ratio"], "label"
        ).collect()
    calibration_rows = np.array(sorted(calibration_rows)).reshape(-1, 3)
    *weights, intercept = _fit_logistic(calibration_rows[:, :2], calibration_rows[:, 2])
    good_count, bad_count = (
        (calibration_rows[:, 2] == label).sum() + 1 for label in (_GOOD, _BAD)
    )
    intercept += np.log(
        (label_counts.get(_GOOD, 0) + 1)
        / (label_counts.get(_BAD, 0) + 1)
        * bad_count
        / good_count
    )
    return CompressionClassifier(
        _train_dictionaries(windows[0] | windows[1]), *weights, float(intercept)
    )


def _sample_windows(sample: DataFrame) -> set[tuple[int, bytes]]:
    """Sample a few windows from each text by hash and collect them as (label, window) pairs."""

    def sample_batch(texts: pa.Array) -> pa.Array:
        windows_per_text = [
            sorted(_iter_windows(text), key=zlib.crc32) for text in _as_bytes(texts)
        ]
        return pa.array(
            [windows[:_WINDOWS_PER_TEXT] for windows in windows_per_text],
            pa.list_(pa.binary()),
        )

    sampled_windows = make_batched_udf(
        sample.sparkSession, sample_batch, "array<binary>"
    )("text")
    rows = sample.select("label", sampled_windows).collect()
    return {(label, bytes(window)) for label, windows in rows for window in windows}


def _train_dictionaries(windows: set[tuple[int, bytes]]) -> tuple[bytes, bytes]:
    bad, good = (
        {window for label, window in windows if label == target}
        for target in (_BAD, _GOOD)
    )
    return _train_dictionary(bad), _train_dictionary(good)


def _train_dictionary(windows: set[bytes]) -> bytes:
    eligible = (
        window
        for window in windows
        if len(zlib.compress(window)) > _MIN_TRAINING_RATIO * len(window)
    )
    shuffled = sorted(eligible, key=lambda window: (zlib.crc32(window[::-1]), window))
    if sum(map(len, shuffled)) < _DICTIONARY_BYTES // 16:
        # Too little data to train on; zstandard also accepts raw content as a dictionary.
        return b"".join(shuffled)
    # Select 256-byte segments, scored by their 8-byte substrings, and train on all windows.
    options = {"k": 256, "d": 8, "split_point": 1.0, "level": _COMPRESSION_LEVEL}
    return zstandard.train_dictionary(_DICTIONARY_BYTES, shuffled, **options).as_bytes()


def _compression_features(
    docs: DataFrame, dictionaries: tuple[bytes, bytes], text_column: str
) -> Column:
    """Return a struct column of compression features, normalized by text length in bytes.

    ``difference`` is the size saved by the good dictionary relative to the bad one. ``ratio`` is
    the compressed size without a dictionary. It puts the difference in context, since no
    dictionary can save anything on a purely repetitive text.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def compute_features(texts: pa.Array) -> pa.Array:
        texts = _as_bytes(texts)
        bad_sizes, good_sizes, baseline_sizes = (
            np.array([_compressed_size(text, compressor) for text in texts])
            for compressor in _build_compressors(broadcast_dictionaries.value)
        )
        lengths = np.maximum(list(map(len, texts)), 1)
        return to_struct_array(
            difference=(bad_sizes - good_sizes) / lengths,
            ratio=baseline_sizes / lengths,
        )

    features_udf = make_batched_udf(
        docs.sparkSession, compute_features, "difference double, ratio double"
    )
    return features_udf(sanitize_text(text_column))


@lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[bytes, bytes],
) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in (*dictionaries, b"")
    ]


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    return sum(
        len(compressor.compress(window)) - _FRAME_OVERHEAD_BYTES
        for window in _iter_windows(text)
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _iter_windows(text: bytes) -> Iterator[bytes]:
    """Split all of ``text`` into evenly sized windows."""
    size = len(text)
    count = -(-len(text) // _WINDOW_BYTES)
    return (
        text[size * index // count : size * (index + 1) // count]
        for index in range(count)
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression by Newton's method and return the weights, then the intercept.

    The ridge penalty keeps the coefficients finite.
    """
    if not len(labels):
        return [0.0] * (features.shape[1] + 1)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-6)
    design = np.column_stack(((features - mean) / std, np.ones(len(labels))))
    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        hessian = design.T * (probs * (1 - probs)) @ design + _RIDGE_PENALTY * np.eye(
            len(coefs)
        )
        coefs += np.linalg.solve(
            hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * coefs
        )
    weights = coefs[:-1] / std
    return [*weights.tolist(), float(coefs[-1] - weights @ mean)]
