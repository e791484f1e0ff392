"""Test the HTML block labeller on held-out pages. All pages and comments are synthetic."""

import re
from html import unescape
from itertools import compress

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.llm.html_blocks import vectorise_blocks, read_page
from reelmart.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    page_main_text,
)
from reelmart.llm.html_layouts import LayoutGenerator
from reelmart.llm.lstm import SequenceLabeller
from reelmart.session import create_local_df
from tests.llm.corpus import collect_sorted, generate_text, sample_table

SCHEMA = "page_id long, html string"
HEADLINE = "The harbour reopens"
STORY = [
    "After two years of repairs, the first ferries docked at the old pier on Monday morning.",
    "Engineers replaced every beam, and the town hopes that visitors will return by the summer.",
    "A second berth is planned, although nobody has yet said who is going to pay for it.",
]
FIRST, SECOND, THIRD = (f"<p>{sentence}</p>" for sentence in STORY)
MENU = "<ul><li><a href=/>Front page</a><li><a href=/s>Sport</a><li><a href=/w>Weather</a></ul>"
COMMENT = "<p>I took that ferry as a child, and I never thought that I would see it again.</p>"
PAGES = {
    "landmarks": f"""<header><h1>The Coast Courier</h1><nav>{MENU}</nav></header><main><article>
        <header><h1>{HEADLINE}</h1></header>{FIRST}<aside><p>Read our series on ports.</p></aside>
        {SECOND}{THIRD}<footer>Filed under transport</footer></article><section id=comments>
        <article>{COMMENT}</article><article>{COMMENT}</article></section></main>
        <footer>© Courier""",
    "class names": f"""<div id=cookieBanner>This site stores small files on your device.</div>
        <div class=top-menu>{MENU}</div><div class="post-body"><h1>{HEADLINE}</h1>{FIRST}{SECOND}
        <div class="ad-slot">Cheap flights to the sun, only this week.</div>{THIRD}
        <form><label>Get our weekly letter</label><button>Go</button></form></div>
        <div class=comment-list><div class=comment>{COMMENT * 4}</div></div>""",
    "no cues": f"""<div class=x1>{MENU}</div><div class=x2><div class=x3><h1>{HEADLINE}</h1>
        {FIRST}{SECOND}{THIRD}</div><div class=x4><h3>Comments</h3><div><b>Kim</b>{COMMENT}</div>
        <div><b>Lee</b>{COMMENT}</div></div></div><div class=x5>All rights reserved.</div>""",
    "a table": f"""<table><tr><td>{MENU}<td><h1>{HEADLINE}</h1>{"<br><br>".join(STORY)}
        <td><a href=/a>Storm warning for the north</a><br><a href=/b>Prices rise</a></table>""",
    "no clutter": f"<h2>{HEADLINE}</h2>{FIRST}{SECOND}{THIRD}",
    "no container": f"<nav>{MENU}</nav><h1>{HEADLINE}</h1>{FIRST}{SECOND}{THIRD}<footer>Imprint",
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir) -> SequenceLabeller:
    return fit_block_labeller(spark.read.parquet(f"{small_dir}/pages.parquet"))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t&amp;&nbsp;&#x1F600; &lt;i&gt;</p>", ["a bc & 😀 <i>"]),
        (
            "<p><b>open<br>next<p>third</i></div><li>x<li>y",
            ["open", "next", "third", "x", "y"],
        ),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- c -->shown",
            ["shown"],
        ),
        (
            "<div hidden><p>no</div><p style='display: none'>no<p>yes<svg><text>no</svg>",
            ["yes"],
        ),
        ("<div>" * 5000 + "deep <![bogus]> 1 < 2 <!-- never closed", ["deep 1 < 2"]),
        (
            "&#00065; &#" + "9" * 5000 + "; cut off " + "<a " * 50_000,
            ["A \ufffd cut off"],
        ),
    ],
    ids=["references", "end tags", "scripts", "hidden", "deep", "endless"],
)
def test_parsed_blocks_match_visible_text(html, blocks):
    assert read_page(html).texts == blocks


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 3, 3, 8, 9])
    vectors = rng.standard_normal((9, 4))
    labels = rng.integers(2, size=9)
    weights = [
        param.astype(float)
        for param in vars(SequenceLabeller.untrained(4, 3, 2)).values()
    ]
    model = SequenceLabeller(*weights)

    def compute_loss() -> float:
        return np.logaddexp(0, model.logits(vectors, offsets) * (1 - 2 * labels)).mean()

    for param, gradient in zip(
        weights, model.gradients(vectors, offsets, labels), strict=True
    ):
        for index in np.ndindex(param.shape):
            baseline = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_block_context_is_bidirectional_and_limited_to_its_page():
    model = SequenceLabeller.untrained(4)
    offsets = np.array([0, 3, 5])
    vectors = np.random.default_rng(2).standard_normal((5, 4))
    baseline = model.logits(vectors, offsets)
    vectors[1] += 1
    assert (model.logits(vectors, offsets) != baseline).tolist() == [True] * 3 + [
        False
    ] * 2


@pytest.mark.parametrize("style", PAGES)
def test_extracts_article_from_handwritten_page(labeller, style):
    page = read_page(PAGES[style])
    content_blocks = compress(
        page.texts, labeller.logits(*vectorise_blocks([page])) > 0
    )
    assert list(content_blocks) == [HEADLINE, *STORY]


def test_labeller_generalises_to_held_out_layouts_and_vocabulary(labeller):
    layouts = LayoutGenerator([generate_text(i, 12) + "." for i in range(200)], seed=99)
    pages, labels = zip(*(layouts.example() for _ in range(300)))
    predictions = labeller.logits(*vectorise_blocks(pages)) > 0
    assert np.mean(predictions == np.concatenate(labels)) > 0.98


def test_extracts_expected_text_from_edge_case_pages(spark, labeller):
    long_page = f"<nav>{MENU}</nav><article>{FIRST * 20_000}</article>"
    pages = [None, "", "<script>never closed", f"<nav>{MENU}</nav>", long_page]
    pages += [PAGES["landmarks"]] * 2 + ["no tags at all", "<p>Hello</p>"]
    df = create_local_df(spark, list(enumerate(pages)), SCHEMA).withColumn(
        "text", F.lit(1)
    )
    article = "\n".join([HEADLINE, *STORY])
    expected = ["", "", "", "", "\n".join([STORY[0]] * 20_000), article, article]
    expected += ["no tags at all", "Hello"]
    assert collect_sorted(extract_main_text(df, labeller), "text") == expected


def test_extracts_exact_article_text_from_sample_pages(spark, large_dir):
    expected = []
    for html in sample_table(large_dir, "pages")["html"].to_pylist():
        fragments = re.split(
            "<[^>]*>", html[html.index("<article>") : html.index("</article>")]
        )
        text = "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )
        expected.append((text, len(text)))
    assert (
        collect_sorted(page_main_text(spark, large_dir), "text", "n_chars") == expected
    )


def test_empty_input_returns_no_rows(spark):
    pages = create_local_df(spark, [], SCHEMA)
    assert extract_main_text(
        pages, fit_block_labeller(pages, layouts=5, steps=2)
    ).isEmpty()
