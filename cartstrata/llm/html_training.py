"""Training the block classifier on pages labelled with their main text."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer

from cartstrata.llm.batches import make_batched_udf, sanitize_text
from cartstrata.llm.html_blocks import Page
from cartstrata.llm.html_scoring import (
    DEFAULT_WEIGHTS,
    BlockFeatures,
    extract_block_features,
)
from cartstrata.sources.scratch import materialize

_NUM_FEATURES = len(BlockFeatures._fields)
_MAX_ITERATIONS, _TOLERANCE = 30, 0.01


def fit_block_weights(
    pages: DataFrame,
    html: str = "html",
    text: str = "text",
    prior: BlockFeatures = DEFAULT_WEIGHTS,
    prior_stddev: float = 5.0,
) -> BlockFeatures:
    """Fit weights for ``extract_main_text`` by logistic regression on every block of every page.

    A block is labelled as content if it matches a blank-line-separated paragraph of ``text``.
    Weights are regularized towards ``prior``, so an unseen feature keeps its prior weight and empty
    input returns the prior. Pages with null ``text`` or markup are ignored, and duplicate pages
    count once per occurrence. Each Newton step runs one Spark aggregation.
    """
    examples_udf = make_batched_udf(
        pages.sparkSession, _build_training_examples, "array<array<double>>"
    )
    labelled_df = pages.filter(col(text).isNotNull())
    examples_df = labelled_df.select(
        explode_outer(examples_udf(sanitize_text(html), sanitize_text(text))).alias(
            "example"
        )
    )
    examples_df = materialize(examples_df).dropna()
    weights = np.zeros(_NUM_FEATURES)
    l2_penalty = prior_stddev**-2
    for _ in range(_MAX_ITERATIONS):
        partial_sums_df = examples_df.mapInArrow(
            partial(_compute_gradient_and_hessian, weights=weights),
            "cell long, part double",
        )
        sums = np.zeros((_NUM_FEATURES + 1, _NUM_FEATURES))
        for cell, total in partial_sums_df.groupBy("cell").sum("part").collect():
            sums.flat[cell] = total
        step = np.linalg.solve(
            sums[1:] + l2_penalty * np.eye(_NUM_FEATURES),
            sums[0] - l2_penalty * (weights - prior),
        )
        weights = weights + step
        if np.abs(step).max() < _TOLERANCE:
            break
    return BlockFeatures(*weights.tolist())


def _build_training_examples(markups: pa.Array, texts: pa.Array) -> pa.Array:
    """Return a ``[label, *features]`` example for each block of each page."""
    examples = []
    for markup, text in zip(markups.to_pylist(), texts.to_pylist()):
        page, paragraphs = Page(markup), {
            " ".join(part.split()) for part in text.split("\n\n")
        }
        block_features = zip(page.blocks, extract_block_features(page))
        examples.append(
            [
                list(map(float, (block.text in paragraphs, *features)))
                for block, features in block_features
            ]
        )
    return pa.array(examples, pa.list_(pa.list_(pa.float64())))


def _compute_gradient_and_hessian(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's log-likelihood gradient followed by its flattened negative Hessian."""
    sums = np.zeros((_NUM_FEATURES + 1, _NUM_FEATURES))
    for batch in batches:
        examples = batch["example"].flatten().to_numpy().reshape(-1, _NUM_FEATURES + 1)
        labels, features = examples[:, 0], examples[:, 1:]
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        sums[0] += (labels - probabilities) @ features
        sums[1:] += features.T * (probabilities * (1 - probabilities)) @ features
    yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})
