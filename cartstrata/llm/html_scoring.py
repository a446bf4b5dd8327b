"""A linear classifier that computes the log odds that each block of a page is main text."""

import math
from operator import mul
from typing import NamedTuple

from cartstrata.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, Block, Page
from cartstrata.llm.html_layout import Layout

_LONG_BLOCK_CHARS = 200


class BlockFeatures(NamedTuple):
    """A block's feature vector, or the model weights for those features."""

    bias: float
    length: float
    link_share: float
    link_share_outside_prose: float
    ends_sentence: float
    prose_tag: float
    in_article: float
    headline: float
    heads_no_text: float
    furniture: float


# Hand-tuned weights for corpora with no labelled pages to train on.
DEFAULT_WEIGHTS = BlockFeatures(
    bias=-4.5,
    length=2.0,
    link_share=-5.0,
    link_share_outside_prose=-4.0,
    ends_sentence=0.5,
    prose_tag=1.0,
    in_article=6.5,
    headline=4.0,
    heads_no_text=-7.0,
    furniture=-20.0,
)


def compute_log_odds(page: Page, weights: BlockFeatures) -> list[float]:
    return [
        sum(map(mul, weights, features)) for features in extract_block_features(page)
    ]


def extract_block_features(page: Page) -> list[BlockFeatures]:
    layout = Layout(page)
    boilerplate_headings = _find_boilerplate_headings(page.blocks, layout)
    return [
        BlockFeatures(
            bias=1,
            length=math.tanh(len(block.text) / _LONG_BLOCK_CHARS),
            link_share=block.link_share,
            link_share_outside_prose=block.link_share * (block.tag not in PROSE_TAGS),
            ends_sentence=block.ends_sentence,
            prose_tag=block.tag in PROSE_TAGS,
            in_article=index in layout.article,
            headline=index in layout.article and block.tag == "h1",
            heads_no_text=index in boilerplate_headings,
            furniture=index in layout.furniture,
        )
        for index, block in enumerate(page.blocks)
    ]


def _find_boilerplate_headings(blocks: list[Block], layout: Layout) -> set[int]:
    """Return the indices of article subheadings whose sections contain only links or boilerplate."""
    boilerplate_headings, text_headings, open_headings = set(), set(), []
    for index in sorted(layout.article)[1:]:
        block, is_boilerplate = blocks[index], index in layout.furniture
        if block.tag in HEADING_TAGS and not is_boilerplate:
            open_headings = [i for i in open_headings if blocks[i].tag < block.tag]
            open_headings += [index] * (block.tag != "h1")
        else:
            (
                boilerplate_headings
                if block.is_link or is_boilerplate
                else text_headings
            ).update(open_headings)
    return boilerplate_headings - text_headings
