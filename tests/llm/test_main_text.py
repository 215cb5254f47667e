"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm import corpus, queries
from tillhouse.llm.html.boosting import BoostedTrees
from tillhouse.llm.html.dom import parse_pages
from tillhouse.llm.html.layouts import MAIN_WORD, OTHER_WORD, SyntheticPage
from tillhouse.llm.html.main_text import (
    decode,
    extract_main_text,
    extract_batch_texts,
    train_extractor,
)

BLOCKS = [
    "A headline of six words here",
    generate_text(1, 26),
    "Short.",
    generate_text(2, 20),
    generate_text(3, 24),
]
BOILERPLATE_TEXT = " ".join(generate_text(4, 70).split())
LINKS = "<ul>" + "<li><a href=/x>Some page</a>" * 5 + "</ul>"

# Hand-written layouts with numbered placeholders for the article blocks.
LAYOUTS = [
    """<header><h1><a href=/>Site</a></h1><nav>{links}</nav></header><div class=cookie-bar>
    <p>{chatter}</p><button>OK</button></div><main><article><h1>{0}</h1><p>{1}<p>{2}
    <div class="ad-slot">{chatter}</div><p>{3}</p><aside>{chatter}</aside><p>{4}</p></article>
    <section id=comments><h2>Comments</h2><article><p>{chatter}</p></article></section></main>
    <footer><p>{chatter}</p></footer>""",
    """<div id=top>{links}</div><div class="wrap has-sidebar"><div class=postBody><h1>{0}</h1>
    <p>{1}</p><h2>{2}</h2><ul><li>{3}<li>{4}</ul><div class=share><a>Mail</a> <a>Print</a></div>
    </div><div class=sidebar><h3>About</h3><p>{chatter}</p>{links}</div></div>
    <div class=commentList><div><b>Kim</b><p>{chatter}</p></div></div><div id=footer>Legal</div>""",
    """<table><tr><td>{links}<td><h1>{0}</h1>{1}<br><br>{2}<br><br>{3}<br><br>{4}
    <tr><td><a href=/>Home</a> | <a href=/>Contact</a></table>""",
    """<div class=x1>{links}</div><div class=x2><div class=x3><h1>{0}</h1><div class=x4>
    <div>{1}</div><div>{2}</div><div>{3}</div><div>{4}</div></div></div><div class=x5>
    <h3>More</h3>{links}</div></div><div class=x6>Copyright 2020 <a href=/>Imprint</a></div>""",
    """<form id=page><nav>{links}</nav><article><header><h1>{0}</h1></header><p>{1}</p>
    <blockquote>{2}</blockquote><form><p>Get our letters</p><input></form><p>{3}</p><p>{4}</p>
    <footer>Filed under <a href=/>news</a></footer><div class=comments><p>{chatter}</p></div>
    </article></form>""",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(create_df(spark, [], corpus.PAGES_SCHEMA))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n &amp;lt; &#233;<p>d<br>e", ["a bc &lt; é", "d", "e"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->x", ["x"]),
        ("<div hidden>a</div><p style='display: none'>b<p>c<button>d</button>", ["c"]),
        ("<b><p>a</b>b</p></div>c<![bad]>d 1 < 2", ["ab", "cd 1 < 2"]),
    ],
)
def test_parsing_keeps_only_visible_blocks(page, blocks):
    assert [text for text in parse_pages([page]).text if text] == blocks


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0)
    trees = BoostedTrees.fit(features[:4000], labels[:4000], n_trees=20)
    assert np.mean((trees.log_odds(features[4000:]) > 0) == labels[4000:]) > 0.97


def test_decode_finds_optimal_selection_without_orphan_nodes():
    rng = np.random.default_rng(0)
    for _ in range(30):
        parent = np.array([rng.integers(-1, node) for node in range(9)])
        log_odds = rng.normal(size=9)
        masks = map(np.array, product([False, True], repeat=9))
        valid_masks = [
            mask for mask in masks if (np.append(mask, True)[parent] >= mask).all()
        ]
        assert (
            decode(parent, log_odds)
            == max(valid_masks, key=lambda mask: mask @ log_odds)
        ).all()


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(model, layout):
    page = layout.format(*BLOCKS, links=LINKS, chatter=BOILERPLATE_TEXT)
    assert extract_batch_texts([page], model)[0].split("\n") == BLOCKS


def test_high_precision_and_recall_on_held_out_synthetic_pages(model):
    pages = [SyntheticPage(seed).html() for seed in range(10_000, 10_300)]
    extracted_text = " ".join(extract_batch_texts(pages, model))
    visible_text = " ".join(parse_pages(pages).text)
    assert extracted_text.count(MAIN_WORD) > 0.98 * visible_text.count(MAIN_WORD)
    assert extracted_text.count(OTHER_WORD) < 0.02 * extracted_text.count(MAIN_WORD)


def test_query_returns_article_text_of_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(corpus.read_pages(spark, sample_dir)):
        blocks = re.search("(?s)<article>(.*)</article>", page)[1].split("<p>")
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == expected


def test_extraction_handles_edge_case_pages(spark, model):
    article = "<article><h1>Title</h1><p>" + LONG_TEXT.replace("\n", "<p>")
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "u", article),
        (3, "u", article),
    ]
    pages = with_conflicting_columns(
        create_df(spark, [*rows, (4, "u", "<div>" * 50_000)], corpus.PAGES_SCHEMA)
    )
    assert collect_sorted_rows(extract_main_text(pages, model)) == [
        (1, None, ""),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", f"Title\n{LONG_TEXT}"),
        (4, "u", ""),
    ]
    assert extract_main_text(pages.limit(0), model).isEmpty()
