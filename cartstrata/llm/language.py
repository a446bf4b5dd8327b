"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartstrata.llm.batches import (
    slice_by_size,
    make_batched_udf,
    to_code_points,
    sizes_to_offsets,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from cartstrata.llm.sampling import sample_per_label
from cartstrata.llm.workers import prepare_workers

UNDETERMINED = "und"
# Maximum languages times buckets. Limits the collected and broadcast model to 64 MB of float32.
MAX_MODEL_CELLS = 2**24

_BATCH_BYTES = 2**17
# Odd 32-bit multipliers: the rolling hash base, and a mixer that spreads hashes across buckets.
_ROLL, _SPREAD = 0x01000193, 0x9E3779B1
_SEPARATOR_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercase n-grams of 1 to ``max_order`` characters into ``2 ** bits`` buckets.

    Each run of ASCII digits, punctuation and whitespace is collapsed into a single separator.
    """

    max_order: int = 3
    bits: int = 16

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the count matrix in CSR form (row offsets, buckets, counts). No row is empty."""
        code_points, sizes = to_code_points(pc.utf8_lower(texts))
        code_points = np.where(
            (code_points > 127) | ((code_points >= 97) & (code_points <= 122)),
            code_points,
            _SEPARATOR_CODE_POINT,
        )
        code_points = np.insert(
            code_points,
            np.repeat(sizes_to_offsets(sizes), 2)[1:-1],
            _SEPARATOR_CODE_POINT,
        )
        row_keys = np.arange(len(texts) + 1) << self.bits
        row_keys = row_keys.astype(np.min_scalar_type(row_keys[-1]))
        rows = np.repeat(row_keys[:-1], sizes + 2)
        keep_mask = np.ones(len(code_points), bool)
        keep_mask[1:] = (
            (code_points[1:] != _SEPARATOR_CODE_POINT)
            | (code_points[:-1] != _SEPARATOR_CODE_POINT)
            | (rows[1:] != rows[:-1])
        )
        code_points = code_points[keep_mask]
        rows = rows[keep_mask]

        keys = []
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(self.max_order):
            hashes = hashes[:-1] * _ROLL + code_points[offset:]
            within_text = rows[offset:] == rows[: len(hashes)]
            keys.append(
                (rows[offset:] | hashes * _SPREAD >> 32 - self.bits)[within_text]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return (
            keys.searchsorted(row_keys),
            (keys & 2**self.bits - 1).astype(np.int64),
            counts,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``log_likelihoods`` has a row per sorted language and a column per bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    hasher: NgramHasher

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the predicted language (``lang_pred``) and its posterior probability (``score``).

        Predictions depend only on the text, which is never truncated. Null texts and texts without
        letters get ``und`` with score 0, as does every text if the model has no languages. Ties go
        to the first language in sort order. Duplicate rows get the same prediction.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        predict_udf = make_batched_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value._predict(texts),
            "lang_pred string, score double",
            _BATCH_BYTES,
        )
        return with_struct_fields(
            docs, predict_udf(sanitize_text(text)), ["lang_pred", "score"]
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        offsets, buckets, counts = self.hasher.counts(texts)
        counts = counts.astype(np.float64)
        joint_log_probs = self.log_priors[:, None] + [
            np.add.reduceat(row[buckets] * counts, offsets[:-1])
            for row in self.log_likelihoods
        ]
        posterior = 1 / np.exp(joint_log_probs - joint_log_probs.max(axis=0)).sum(
            axis=0
        )
        predictions = pa.array(self.languages).take(joint_log_probs.argmax(axis=0))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return to_struct_array(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, posterior, 0.0),
        )


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 10_000,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.05,
    label: str = "lang",
    id_column: str = "doc_id",
    text: str = "text",
) -> LanguageModel:
    """Fit a model on the labelled rows, counting duplicates once per occurrence.

    Priors use all labelled rows. N-grams are counted in Spark over the full texts of about
    ``rows_per_language`` rows per language, sampled by a hash of the id. Languages whose texts
    contain no letters are excluded from the model.
    """
    prepare_workers(docs.sparkSession)
    labelled_df = docs.select(
        col(id_column).alias("id"),
        col(label).cast("string").alias("label"),
        sanitize_text(text),
    ).toDF("id", "label", "text")
    max_languages = MAX_MODEL_CELLS >> hasher.bits
    label_counts = (
        labelled_df.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .limit(max_languages + 1)
    )
    label_counts = dict(sorted(label_counts.collect()))
    if len(label_counts) > max_languages:
        raise ValueError(
            f"{hasher.bits} bits leave room for {max_languages} languages; use fewer bits"
        )

    sample_df = sample_per_label(
        labelled_df, "label", label_counts, "id", rows_per_language
    )
    ngram_counts = (
        sample_df.filter(col("text").rlike(r"\p{L}"))
        .select("label", "text")
        .mapInArrow(
            partial(_count_ngrams, languages=list(label_counts), hasher=hasher),
            "cell long, count long",
        )
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    matrix = np.zeros((len(label_counts), 2**hasher.bits))
    matrix.flat[ngram_counts[0].to_numpy()] = ngram_counts[1].to_numpy()
    has_ngrams = matrix.any(axis=1)
    matrix = matrix[has_ngrams] + smoothing
    priors = np.array(list(label_counts.values()))[has_ngrams]
    return LanguageModel(
        [language for language, seen in zip(label_counts, has_ngrams) if seen],
        np.log(priors / priors.sum()),
        np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32),
        hasher,
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], hasher: NgramHasher
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(languages) << hasher.bits, np.int64)
    for batch in batches:
        label_ids = (
            pc.index_in(batch["label"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
        ):
            offsets, buckets, counts = hasher.counts(batch["text"][row_slice])
            cells = (
                np.repeat(label_ids[row_slice] << hasher.bits, np.diff(offsets))
                | buckets
            )
            np.add.at(totals, cells, counts)
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "count": totals[cells]})
