"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

Each block of a page is a node. Its classifier score sets the capacity of its edge to the content
or boilerplate terminal. Consecutive and sibling blocks are connected by smoothness edges, so that
a short line or a link inside an article gets the same label as its neighbours.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cartstrata.llm.batches import make_batched_udf, sanitize_text
from cartstrata.llm.html_blocks import Block, Page
from cartstrata.llm.html_scoring import DEFAULT_WEIGHTS, BlockFeatures, compute_log_odds
from cartstrata.llm.min_cut import find_source_side

# Capacities are log odds scaled to integer tenths, which keeps the flow exact.
_SCALE = 10
_SIBLING_DISTANCE = 2
_CONTRAST_THRESHOLD = 12


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    weights: BlockFeatures = DEFAULT_WEIGHTS,
    smoothness: float = 2.0,
) -> DataFrame:
    """Add a ``text`` column with the content blocks of the whole page, joined by blank lines.

    ``smoothness`` is the cost, in log odds, of labelling two adjacent siblings differently. Null
    or empty markup, or a page without content, produces an empty string. Unclosed and stray tags
    are tolerated at any length and depth. Blocks for which both labels cost the same are dropped.
    Pages are processed independently, without deduplication.
    """

    def extract_batch(markup: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(page, weights, smoothness) for page in markup.to_pylist()
        ]
        return pa.array(texts, pa.string())

    extract_udf = make_batched_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn("text", extract_udf(sanitize_text(html_column)))


def extract_page_text(
    markup: str, weights: BlockFeatures = DEFAULT_WEIGHTS, smoothness: float = 2.0
) -> str:
    """Extract the main text of a single page. See ``extract_main_text`` for details."""
    page = Page(markup)
    scores = compute_log_odds(page, weights)
    edges = [
        (
            a,
            b,
            round(
                _SCALE
                * smoothness
                * proximity
                * _score_similarity(scores[a], scores[b])
            ),
        )
        for a, b, proximity in _iter_neighbour_pairs(page.blocks)
    ]
    is_content = find_source_side([round(_SCALE * score) for score in scores], edges)
    return "\n\n".join(
        block.text for block, keep in zip(page.blocks, is_content) if keep
    )


def _iter_neighbour_pairs(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield (neighbour index, index, proximity) for each block's predecessor and previous sibling."""
    last_index_by_parent = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, min(
                1, _SIBLING_DISTANCE / max(block.distance, 1)
            ) ** 2
        parent = block.element.block.parent
        if (sibling := last_index_by_parent.get(parent, index)) < index - 1:
            yield sibling, index, 0.5
        last_index_by_parent[parent] = index


def _score_similarity(score: float, other_score: float) -> float:
    """Return the Gaussian similarity of two scores.

    This weakens edges across large score gaps, so an advert does not get the next line dropped.
    """
    return math.exp(-(((score - other_score) / _CONTRAST_THRESHOLD) ** 2))
