import random
import time

import pytest

from cartstrata.llm.extraction import extract_main_text, extract_page_text
from cartstrata.llm.html_scoring import DEFAULT_WEIGHTS
from cartstrata.llm.html_training import fit_block_weights
from tests.llm.corpus import prose

# All pages in this module are synthetic, including their notices, ads and comments.
A = prose(1, 60)
B = prose(2, 45)
LEAD = prose(4, 30)
NOISE, MORE = prose(3, 30), prose(5, 50)
LINKS = "".join(
    f"<li><a href=/{word}>{word}</a></li>" for word in ("Home", "News", "About")
)
MENU = f"<div><ul>{LINKS}</ul></div>"
FOOT = "<div>&copy; 2020 Site</div>"
TEXT = f"<p>{A}</p><p>{B}</p>"
BODY = f"<h1>Title</h1>{TEXT}"

PLAIN_ARTICLES = {
    "second rank in a header": f"{MENU}<article><header><h2>Title</h2></header>{TEXT}</article>",
    "header in a bare box": f"{MENU}<div><header><h1>Title</h1></header>{TEXT}</div>{FOOT}",
    "named header": f"""{MENU}<div><div class=post-header><h1>Title</h1></div>
        <div class=post-body>{TEXT}</div></div>{FOOT}""",
    "linked headline": f"{MENU}<article><h1><a href=/x>Title</a></h1>{TEXT}</article>",
    "linked site name": f"""<div><h1><a href=/>Site</a></h1><p>{MORE}</p></div>{MENU}
        <div><h2>Title</h2>{TEXT}</div>{FOOT}""",
    "plain site name": f"""<div><h1>Site</h1><p>{NOISE}</p></div>{MENU}
        <div><h2>Title</h2>{TEXT}</div>{FOOT}""",
    "teaser with a headline": f"""<div class=post>{BODY}</div>
        <div><article><h1><a href=/n>Next</a></h1><p>Read on.</p></article></div>""",
    "form as frame": f"<form>{MENU}<div><h2>Title</h2>{TEXT}</div>{FOOT}</form>",
    "sidebar as frame": f"""<div class=layout-sidebar>{MENU}<article><h2>Title</h2>{TEXT}</article>
        <aside>{NOISE}</aside></div><div id=comments><p>{MORE * 9}</p></div>""",
    "widget as frame": f"""<div class=widget><div class=post><h3>Title</h3>
        <div class="post-body entry-content">{TEXT}</div></div></div><div id=side>{NOISE}</div>""",
    "no box at all": f"""<p><a href=/>Home</a> | <a href=/a>News</a></p>{BODY}<hr>
        <p>&copy; 2020 Site. All rights reserved.</p>""",
    "cells": f"<table><tr><td>{LINKS}<td><b>Title</b><br><br>{A}<br><br>{B}<td>{NOISE}</table>",
    "advert in a paragraph": f"<div><h1>Title</h1><p>{A} <span class=ad>{NOISE}</span><p>{B}</div>",
    "adverts by attribute": f"""<article>{BODY}<div aria-label=Advertisement>{NOISE}</div>
        <div data-ad-slot=3>{MORE}</div><div aria-hidden=true>{NOISE}</div></article>""",
    "names in one word": f"""<div class=mainmenu><p>{NOISE}</div><div>{BODY}
        <div class=adbox>{NOISE}</div><div id=usercomments><p>{MORE}</div></div>""",
    "invented tags": f"<div>{BODY}<amp-ad>{NOISE}</amp-ad><p></p><cookie-bar><p>{MORE}</div>",
    "heading over links": f"<article>{BODY}<h3>More to read</h3><ul>{LINKS}</ul></article>",
    "comments as items": f"<div><div>{BODY}</div><ol>{f'<li><b>Ann</b> {MORE}' * 8}</ol></div>",
    "comments under a heading": f"<div>{BODY}<h3>3 Comments</h3><div><p>{NOISE}</div></div>",
    "heading over comments": f"<main>{BODY}<h3>Feedback</h3><div class=comment>{MORE}</div></main>",
    "comments as paragraphs": f"<div><div>{BODY}</div><div>{f'<p>Ann: {MORE}' * 9}</div></div>",
    "long unnamed sidebar": f"<div>{BODY}</div><div><h3>About</h3>{f'<p>{MORE}' * 8}</div>",
    "long site header": f"""<div class=header><h1>Site</h1><p>{MORE * 3}</div>
        <div><h2>Title</h2>{TEXT}</div>""",
    "site header in the frame": f"""<div class=main-wrap><header><h1>Site</h1>{MENU}</header>
        <h2>Title</h2>{TEXT}</div>""",
    "content of a widget": f"""<div id=side><div class=widget-content><p>{MORE * 3}</div></div>
        <div><h2>Title</h2>{TEXT}</div>""",
    "notices with buttons": f"""<div><p>{MORE} {MORE}</p><div><button>OK</button></div></div>
        <main>{BODY}<div><p>{NOISE}</p><input type=email></div></main>""",
}

STRUCTURES = {
    "sections": (f"<section><h4>Part</h4><p>{LEAD}</section>" * 2, ["Part", LEAD] * 2),
    "anchors": (
        f"<div><h2><a href=#x>Part</a></h2><p>{LEAD}</div>" * 2,
        ["Part", LEAD] * 2,
    ),
    "section header": (
        f"<section><header><h2>Part</h2></header><p>{A}</section>",
        ["Part", A],
    ),
    "nested lists": (
        f"<ul>{'<li>Fruit<ul><li>Pear</ul>' * 2}</ul>",
        ["Fruit", "Pear"] * 2,
    ),
    "table": (
        "<table><tr><th>x<th>Comments<tr><td>1<td>2</table>",
        ["x", "Comments", "1", "2"],
    ),
    "code": (
        "<div><pre><span class=comment># note</span></pre><button>Copy</div>",
        ["# note"],
    ),
    "terms": (f"<dl>{f'<div><dt>Term<dd>{LEAD}</div>' * 2}</dl>", ["Term", LEAD] * 2),
    "licence": (
        "<p>&copy; 2020. All rights reserved.",
        ["© 2020. All rights reserved."],
    ),
}


@pytest.mark.parametrize("layout", PLAIN_ARTICLES)
def test_extracts_article_from_unusual_layout(layout):
    assert extract_page_text(PLAIN_ARTICLES[layout]).split("\n\n") == ["Title", A, B]


@pytest.mark.parametrize("structure", STRUCTURES)
def test_keeps_article_content_that_resembles_boilerplate(structure):
    markup, blocks = STRUCTURES[structure]
    page = f"{MENU}<article>{BODY}{markup}</article>"
    assert extract_page_text(page).split("\n\n") == ["Title", A, B, *blocks]


def test_boilerplate_only_page_yields_empty_text():
    assert (
        extract_page_text(f"{MENU}<aside><h3>About</h3><p>{MORE}</aside>{FOOT}") == ""
    )
    assert extract_page_text(f"{MENU}<article></article><div><p>{NOISE}</div>") == ""


def test_keeps_lead_paragraph_between_headline_and_body():
    header = f"<div><h1>Title</h1><p>{LEAD}</div>"
    page = f"{MENU}<div>{header}<div class=story-body>{TEXT * 2}</div></div>{FOOT}"
    assert extract_page_text(page).split("\n\n") == ["Title", LEAD, A, B, A, B]


def build_random_page(seed: int) -> tuple[str, str]:
    """Return random HTML and its article text, using semantic tags, class hints or neither."""
    rng = random.Random(seed)
    style = rng.choice(["tags", "names", "none"])

    def generate_text(min_words: int, max_words: int) -> str:
        return prose(rng.getrandbits(30), rng.randint(min_words, max_words))

    def wrap(tag: str, class_name: str, content: str) -> str:
        tag = tag if style == "tags" else "div"
        class_name = f"x{sum(class_name.encode())}" if style == "none" else class_name
        return f"<{tag} class={class_name}>{content}</{tag}>"

    def maybe_include(markup: str) -> str:
        return markup * (rng.random() < 0.6)

    blocks = [("h1", generate_text(3, 9)[:-1]), ("p", generate_text(20, 80))]
    for _ in range(rng.randint(1, 8)):
        blocks += [("h2", generate_text(2, 5)[:-1])] * (rng.random() < 0.2)
        blocks.append(
            (
                rng.choice(["p", "p", "p", "blockquote", "pre", "li"]),
                generate_text(2, 80),
            )
        )
    article = wrap(
        "article", "post", "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
    )
    replies = (
        f"<a href=/u>Ann</a><p>{generate_text(5, 60)}</p>"
        for _ in range(rng.randint(1, 9))
    )
    comments = wrap(
        "section",
        "comments",
        "".join(wrap("div", "comment", reply) for reply in replies),
    )
    sidebar = wrap(
        "aside",
        "sidebar",
        f"<h3>{generate_text(1, 2)[:-1]}</h3><p>{generate_text(10, 40)}</p>{MENU}",
    )
    content_template = rng.choice(
        ["{}", "<div>{}</div>", wrap("main", "content", "{}")]
    )
    sections = [
        maybe_include(
            wrap(
                "div",
                "cookie-notice",
                f"<p>{generate_text(15, 40)}</p><button>OK</button>",
            )
        ),
        wrap("header", "header", f"<a href=/>Site</a>{wrap('nav', 'menu', MENU)}"),
        content_template.format(
            maybe_include(sidebar)
            + article
            + maybe_include(comments)
            + maybe_include(sidebar)
        ),
        maybe_include(f"<form><p>{generate_text(10, 20)}</p><input></form>"),
        wrap("footer", "footer", f"<p>{generate_text(5, 25)}</p>{MENU}"),
    ]
    return "".join(sections), "\n\n".join(text for _, text in blocks)


def test_extracts_articles_from_random_pages():
    pages = {seed: build_random_page(seed) for seed in range(600)}
    assert [
        seed for seed, (page, text) in pages.items() if extract_page_text(page) != text
    ] == []


@pytest.mark.parametrize(
    "part", ["<div><input>Ask.", "<div><h1>T</h1>", "<h3>Comments</h3><div>x"]
)
def test_extraction_time_scales_linearly_with_page_size(part):
    def measure_cpu_seconds(count: int) -> float:
        start = time.process_time()
        extract_page_text(part * count)
        return time.process_time() - start

    assert measure_cpu_seconds(20_000) < 60 * measure_cpu_seconds(1000) + 0.5


def test_fit_block_weights_learns_corpus_specific_main_text(spark):
    def build_page_with_sources(seed: int) -> tuple[str, str]:
        lines = [prose(seed, 40), prose(seed + 100, 3), prose(seed + 200, 4)]
        sources = "".join(f"<li><a href=/s>{line}</a>" for line in lines[1:])
        return f"{MENU}<article><p>{lines[0]}<ul>{sources}</ul></article>", "\n\n".join(
            lines
        )

    train_rows, test_rows = (
        [*map(build_page_with_sources, seeds)] for seeds in (range(30), range(30, 40))
    )
    train_rows += [train_rows[0], (None, "text"), (BODY, None), ("", "")]
    weights = fit_block_weights(
        spark.createDataFrame(train_rows, "html string, text string")
    )
    test_df = spark.createDataFrame(test_rows, "html string, truth string")
    assert all(
        row.text == row.truth
        for row in extract_main_text(test_df, weights=weights).collect()
    )
    assert not any(extract_page_text(page) == text for page, text in test_rows)
    assert weights.furniture == pytest.approx(DEFAULT_WEIGHTS.furniture)
    assert fit_block_weights(test_df.limit(0), text="truth") == pytest.approx(
        DEFAULT_WEIGHTS
    )
