"""Extract the main text of web pages by scoring DOM nodes with boosted trees and pruning the DOM.

The model predicts whether a node contains any main text. The decoder then selects the
highest-scoring set of nodes in which every node's parent is also selected. A long paragraph in a
comment section is therefore dropped with that section, while an ad inside an article is dropped on
its own. Extraction needs no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_slices
from tillhouse.llm.corpus import null_to_empty, sample_by_key
from tillhouse.llm.html.boosting import BoostedTrees
from tillhouse.llm.html.dom import (
    ARTICLE,
    FURNITURE,
    HEADLINE,
    NAMED_FURNITURE,
    TEXT,
    Forest,
    parse_pages,
)
from tillhouse.llm.html.layouts import MAIN_WORD, SyntheticPage
from tillhouse.llm.html.node_features import extract_node_features


def train_extractor(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_chars: int = 50_000,
    n_synthetic_pages: int = 700,
) -> BoostedTrees:
    """Train the node classifier on synthetic pages and sampled ``pages`` (``page_id``, ``html``).

    The sample has at most ``max_pages`` pages of at most ``max_page_chars`` characters. Only those
    with their headline in an ``article`` or ``main`` element are used, labelled from their markup.
    """
    sampled_ids = sample_by_key(pages.select("page_id").dropna(), "page_id", max_pages)
    sample = pages.select("page_id", "html").join(
        F.broadcast(sampled_ids), "page_id", "left_semi"
    )
    sample = sample.where(F.length("html") <= max_page_chars).orderBy("page_id", "html")
    crawled = parse_pages(row.html for row in sample.limit(max_pages).collect())
    is_labelled, crawled_labels = _labels_from_markup(crawled)
    synthetic = parse_pages(
        SyntheticPage(seed).html() for seed in range(n_synthetic_pages)
    )
    synthetic_labels = np.array(
        [text.startswith(MAIN_WORD) for text in synthetic.text], bool
    )
    features = np.vstack(
        [extract_node_features(synthetic), extract_node_features(crawled)[is_labelled]]
    )
    has_main_text = (
        np.append(
            synthetic.below(synthetic_labels),
            crawled.below(crawled_labels)[is_labelled],
        )
        > 0
    )
    return BoostedTrees.fit(np.asfortranarray(features), has_main_text)


def _labels_from_markup(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the nodes on pages with exactly one headlined article and of article text."""
    is_candidate = forest.has(ARTICLE) & (forest.below(forest.has(HEADLINE)) > 0)
    is_article = is_candidate & (forest.below(is_candidate) == 1)
    in_article = forest.above(is_article) > 0
    is_boilerplate = forest.has(FURNITURE | NAMED_FURNITURE) & in_article & ~is_article
    page = forest.page()
    is_labelled = (np.bincount(page, is_article) == 1)[page]
    return is_labelled, forest.has(TEXT) & in_article & (
        forest.above(is_boilerplate) == 0
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; a ``br`` also ends a block. Null, empty or textless pages
    yield an empty string. Duplicate rows are preserved; rows with a null id are dropped.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = extract_batch_texts(batch["html"].to_pylist(), model)
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    valid_pages = pages.where(F.col("page_id").isNotNull())
    inputs = valid_pages.select(
        F.col("page_id").cast("bigint"), "url", null_to_empty("html")
    )
    return map_slices(inputs, extract_batch, "page_id bigint, url string, text string")


def extract_batch_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page in a batch."""
    forest = parse_pages(pages)
    keep_mask = decode(forest.parent, model.log_odds(extract_node_features(forest)))
    blocks: list[list[str]] = [[] for _ in pages]
    text_nodes = np.flatnonzero(keep_mask & forest.has(TEXT))
    for page, node in zip(forest.page()[text_nodes].tolist(), text_nodes.tolist()):
        blocks[page].append(forest.text[node])
    return ["\n".join(texts) for texts in blocks]


def decode(parent: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total ``log_odds``, keeping no node without its parent.

    Parents must precede their children, and roots have a parent of -1. Ties drop the node.
    """
    parents = parent.tolist()
    subtree_scores = [*log_odds.tolist(), 0.0]
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    keep_mask = [False] * len(parents) + [True]
    for node, parent_node in enumerate(parents):
        keep_mask[node] = keep_mask[parent_node] and subtree_scores[node] > 0
    return np.array(keep_mask[:-1], bool)
