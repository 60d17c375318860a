"""Tests for HTML block splitting, model gradients and text extraction on held-out pages."""

import html
import re

import numpy as np
import pytest

from shelfcast.llm import block_labeller
from shelfcast.llm.html_blocks import split_blocks
from shelfcast.llm.html_examples import (
    ALL_MARKERS,
    SyntheticPageGenerator,
    labels_from_markup,
)
from shelfcast.llm.html_extraction import (
    extract_articles,
    extract_main_text,
    train_labeller,
)
from shelfcast.llm.queries import page_texts
from tests.llm.corpus import ZipfTextGenerator, with_clashing_columns

# Synthetic news page.
PAGE = """<!DOCTYPE html><html><head><title>Rivers <b>rise</title><style>p{}</style></head>
<body class="with-sidebar">
<div id="cookieNotice">We use cookies to improve your visit. <button>Accept</button></div>
<header><a href="/">The Valley Post</a><nav><ul><li><a href=a>News</a><li><a href=b>Sport</a></ul>
</nav></header><main><article><h1>Rivers rise after a week of rain</h1>
<p>The river rose by two metres &amp; flooded the <a href="x?a>b">lower town</a> on Monday night.
<div class="ad-slot">Buy boots today and save twenty percent on your second pair.</div>
<h2>What comes next</h2><p>Engineers   expect the water
to fall by Friday.</p><ul><li>Schools stay closed<li>Buses are diverted</ul>
<section class="comments"><h3>Comments</h3><div><p>We saw it coming for years.</p></div></section>
</article><aside><p>Our most read stories of the week, chosen by the editors.</p></aside></main>
<form><label>Email</label><input name=e><button>Subscribe</button></form>
<footer>&copy; The Valley Post</footer><script>document.write("</p><p>late")</script>"""
ARTICLE = """Rivers rise after a week of rain
The river rose by two metres & flooded the lower town on Monday night.
What comes next
Engineers expect the water to fall by Friday.
Schools stay closed
Buses are diverted"""


@pytest.fixture(scope="module")
def labeller(spark, small_folder):
    return train_labeller(spark.read.parquet(f"{small_folder}/pages.parquet"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "a<b>b</b>c<br>d<p>e&#233;&nbsp; &lt;p&gt;</div><hr>f",
            ["abc d", "eé <p>", "f"],
        ),
        (
            "1 < 2 <!-- <p>hidden --> <SCRIPT>x</p></script > 3<svg><text>y</svg>4",
            ["1 < 2 34"],
        ),
        ("<p title='>'>kept<p class=\"cut", ["kept"]),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, ["deep"]),
        (None, []),
    ],
    ids=range(5),
)
def test_split_blocks_handles_malformed_html(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    pages = [split_blocks(PAGE), [], split_blocks("<p>one<p>two")]
    features = block_labeller.extract_features(pages, {"p": 1, "article": 2, "nav": 3})
    labels = np.array([label for page in pages for label in labels_from_markup(page)])
    weights = block_labeller.initialize_weights(4, rng)
    weights = {name: 3 * values.astype(float) for name, values in weights.items()}

    def loss(name, delta):
        logits = block_labeller.forward(
            {**weights, name: weights[name] + delta}, features
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in block_labeller.compute_gradients(
        weights, features, labels
    ).items():
        delta = 1e-6 * rng.standard_normal(gradient.shape)
        delta[0] *= name != "paths"
        central_difference = (loss(name, delta) - loss(name, -delta)) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


def test_held_out_accuracy_with_and_without_semantic_markup(labeller):
    generator = SyntheticPageGenerator(ZipfTextGenerator().words(5000), seed=99)
    pages = [split_blocks(generator.page()) for _ in range(200)]
    labels = np.concatenate([labels_from_markup(page) for page in pages])
    unmarked = [
        [block._replace(path=block.path - ALL_MARKERS) for block in page]
        for page in pages
    ]
    without_context = [[block] for page in unmarked for block in page]
    marked_accuracy, unmarked_accuracy, no_context_accuracy = (
        (labeller.label(variant) == labels).mean()
        for variant in (pages, unmarked, without_context)
    )
    assert (
        marked_accuracy >= 0.995
        and unmarked_accuracy >= 0.9
        and no_context_accuracy < unmarked_accuracy - 0.03
    )


def test_extraction_handles_edge_case_rows(spark, labeller):
    generator = ZipfTextGenerator()
    lines = [generator.text(1 + n % 40) for n in range(5000)]
    long_page = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(lines)}</article><footer>End</footer>"
    rows = [
        (1, PAGE),
        (1, PAGE),
        (None, long_page),
        (3, None),
        (4, ""),
        (5, "<script>only</script>"),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    texts = [row.text for row in extract_main_text(pages_df, labeller).collect()]
    assert texts == [ARTICLE, ARTICLE, "\n".join(lines), "", "", ""]


@pytest.mark.parametrize(
    ("layout", "tag"),
    [
        ("{article}<section class=comments>{clutter}</section>", "<p>"),
        ("<main>{article}<div id=comments>{clutter}</div></main>", "<p>"),
        ("<aside>{clutter}</aside>{article}", "<p>"),
        ("<nav><ul>{clutter}</ul></nav>{article}", "<li>"),
    ],
    ids=["comments", "comments_in_main", "sidebar", "menu"],
)
def test_excludes_long_runs_of_boilerplate_blocks(labeller, layout, tag):
    generator = ZipfTextGenerator()
    body = generator.text(30)
    boilerplate = "".join(tag + generator.text(1 + n % 40) for n in range(2000))
    page = layout.format(
        article=f"<article><h1>High water</h1><p>{body}</article>", clutter=boilerplate
    )
    assert extract_articles([page], labeller) == [f"High water\n{body}"]


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []


def test_query_extracts_full_text_of_every_article(spark, medium_folder):
    rows_by_id = {
        row.page_id: row for row in page_texts(spark, medium_folder).collect()
    }
    for page in spark.read.parquet(f"{medium_folder}/pages.parquet").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        assert rows_by_id[page.page_id] == (page.page_id, page.url, text, len(text))
