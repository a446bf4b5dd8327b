import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cartstrata.llm import queries
from cartstrata.llm.extraction import extract_main_text, extract_page_text
from cartstrata.llm.min_cut import find_source_side
from tests.llm.corpus import prose

# All pages in this module are synthetic, including their notices, ads and comments.
FIRST = prose(1, 60)
SECOND = prose(2, 45)
NOISE = prose(3, 30)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
)
BODY = f"<h1>Title</h1><p>{FIRST}<p>Yes<h2>Part two</h2><p>{SECOND}</p>"
ARTICLE = "\n\n".join(["Title", FIRST, "Yes", "Part two", SECOND])

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{NOISE}</header><nav><ul>{LINKS}</ul></nav>
        <main><article>{BODY}</article><section id=comments><article><p>{NOISE * 9}</article>
        </section></main><aside><p>{NOISE}</aside><footer><p>{NOISE}</footer>""",
    "named": f"""<body class="sidebar"><div class="cookieBanner"><p>{NOISE}</div>
        <div class="content-sidebar-wrap"><div class="post has-comments">{BODY}</div>
        <div class=sidebar><p>{NOISE}</div></div><div id="page-footer">{NOISE}</div>""",
    "unnamed": f"""<div class=x1><ul>{LINKS}</ul></div><div class=x2>{NOISE}</div>
        <div class=x3><div class=x4>{BODY}</div><div class=x5><h3>More</h3><ul>{LINKS}</ul></div>
        </div><div class=x6><div><b>Reader</b><p>{NOISE}</div></div><div>&copy; 2020</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td colspan=2>All rights</table>""",
    "interrupted": f"""<article><header><h1>Title</h1><p>By someone</header><p>{FIRST}</p>
        <div class="ad">{NOISE}</div><p>Yes</p><form><label>Mail</label><button>Go</button></form>
        <h2 id="social-life">Part two</h2><p hidden>{NOISE}<p>{SECOND}<ul>{LINKS}</ul></article>""",
    "in a form": f"<form><div class=menu><ul>{LINKS}</ul></div><div>{BODY}</div></form>",
    "with teasers": f"""<div class=entry-content>{BODY}</div>
        <div><article><h3><a href=/next>Next</a></h3><p>Read on.</article></div>""",
    "headline apart": f"""<div><ul>{LINKS}</ul></div><h1>Title</h1>
        <div class="css-1ad4"><p>{FIRST}<p>Yes<h2>Part two</h2><p>{SECOND}</div>
        <div><p>{NOISE}<p>{NOISE}</div><div>{NOISE}</div>""",
    "in parts": f"""<div><ul>{LINKS}</ul></div><div><div><h1>Title</h1></div>
        <div><p>{FIRST}<p>Yes</div><div><small>Advertisement</small><p>{NOISE}</div>
        <div><h2>Part two</h2><div><a href=/buy>{NOISE}</a></div><p>{SECOND}</div></div>
        <div>{NOISE}</div>""",
    "only boxes": f"""<div><ul>{LINKS}</ul></div><div><div>Title</div><div>{FIRST}</div>
        <div>Yes</div><div>Part two</div><div>{SECOND}</div></div><div>&copy; 2020</div>""",
    "comments within": f"""<article>{BODY}<section><h3>1 comment</h3><p>{NOISE}</section>
        <div>{f"<div class=c><b>Reader</b><p>{NOISE * 5}</div>" * 2}</div></article>""",
    "unnamed comments": f"""<div><div>{BODY}</div>
        <div>{f"<div><div><a href=/u>Reader</a> wrote</div><p>{NOISE}</div>" * 6}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><title>Tab</title>{LAYOUTS[layout]}")
        == ARTICLE
    )


def test_smoothness_keeps_link_between_paragraphs():
    page = f"<article><p>{FIRST}<p><a href=/source>The source</a><p>{SECOND}</article>"
    assert extract_page_text(page) == f"{FIRST}\n\nThe source\n\n{SECOND}"
    assert extract_page_text(page, smoothness=0) == f"{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a &amp;amp;\n&lt;b&gt;&nbsp;&#233;&#xE9; </p>", "a &amp; <b> éé"),
        ("<P>in<B>line</B> a<br>b<br> <br>c", "inline a b\n\nc"),
        (
            '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            "yes",
        ),
        ('<p title="a > b">1 < 2</p></div></span>', "1 < 2"),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>a &#" + "9" * 5000 + ";", "a �"),
        ("no markup", "no markup"),
        ("<nav>menu</nav><article></article><footer>end.</footer>", ""),
    ],
    ids=range(8),
)
def test_strips_markup_and_normalizes_whitespace(markup, text):
    assert extract_page_text(markup) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|\w+", "".join(LAYOUTS.values())) + [*"<&'"]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    blocks = extract_page_text("".join(fragments)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labeling(preferences, edges):
    def cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        unary_cost = sum(
            abs(p) for p, label in zip(preferences, labels) if label != (p > 0)
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), sum(
            labels
        )

    assert tuple(find_source_side(preferences, edges)) == min(
        product((False, True), repeat=7), key=cost
    )


def test_handles_edge_case_pages_column_conflicts_and_empty_input(spark):
    long_html = "<article>" + "<p>Line." * 50_000
    nested_html = "<div>" * 50_000 + "<p>Deep."
    rows = [(None, None), (1, ""), (2, long_html), (3, nested_html), (3, nested_html)]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").withColumn(
        "text", lit(1)
    )
    texts = [row.text for row in extract_main_text(pages_df).collect()]
    assert texts == ["", "", "\n\n".join(["Line."] * 50_000), "Deep.", "Deep."]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_query_extracts_articles_from_sample_data(spark, medium_data):
    expected = []
    for page in queries.read_table(spark, medium_data, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.page_texts(spark, medium_data).collect()) == sorted(expected)
