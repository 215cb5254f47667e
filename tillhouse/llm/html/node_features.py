"""DOM node features derived from each node's flags, subtree, ancestors and siblings."""

import numpy as np

from tillhouse.llm.html.dom import (
    ARTICLE,
    CONTROL,
    FURNITURE,
    HEADER,
    HEADING,
    HEADLINE,
    ITEM,
    N_FLAGS,
    NAMED_CONTENT,
    NAMED_FURNITURE,
    TEXT,
    Forest,
)


def extract_node_features(forest: Forest) -> np.ndarray:
    """Build a feature matrix with one row per node, independent of language and wording."""
    nodes = np.arange(len(forest.parent))
    page = forest.page()
    root = np.flatnonzero(forest.parent < 0)[page]
    parent = np.where(forest.parent < 0, nodes, forest.parent)
    own_chars = np.fromiter(map(len, forest.text), np.int64, len(nodes))
    own_nonlink_chars = own_chars - forest.link_chars
    chars = forest.below(own_chars)
    nonlink_chars = forest.below(own_nonlink_chars)
    n_text_nodes = forest.below(forest.has(TEXT))
    n_nodes = forest.end - nodes
    link_density = 1 - nonlink_chars / np.maximum(chars, 1)
    mean_text_length = chars / np.maximum(n_text_nodes, 1)
    page_fraction = nonlink_chars / np.maximum(nonlink_chars[root], 1)

    is_headline = _find_headlines(forest, page, nonlink_chars)
    has_headline = forest.below(is_headline) > 0
    # A wrapper around the whole article is not boilerplate, regardless of its tag or attributes.
    wraps_article = has_headline & (n_text_nodes > 1) & (page_fraction > 0.25)
    in_boilerplate = forest.above(
        forest.has(FURNITURE | NAMED_FURNITURE) & ~wraps_article
    )
    in_header = forest.above(forest.has(HEADER))
    in_headline = forest.above(is_headline)
    body_chars = forest.below(
        own_nonlink_chars * (in_boilerplate + in_header + in_headline == 0)
    )
    body_fraction = body_chars / np.maximum(body_chars[root], 1)
    has_headline_and_body = has_headline & (body_chars > 0)

    # A text node that is an only child takes its sibling features from its enclosing element.
    element = np.where(forest.has(TEXT) & (n_nodes[parent] == 2), parent, nodes)
    container = parent[element]
    n_children = np.bincount(parent, forest.parent >= 0, len(nodes))
    next_sibling = np.minimum(forest.end[element], len(nodes) - 1)
    has_next_sibling = (forest.end[element] < forest.end[container]) & (
        element != container
    )
    prev_sibling_chars = np.zeros(len(nodes))
    prev_sibling_chars[next_sibling[has_next_sibling]] = chars[
        element[has_next_sibling]
    ]
    nonlink_offset = own_nonlink_chars.cumsum() - own_nonlink_chars
    flags = forest.marks | np.where(forest.has(TEXT), forest.marks[parent], 0)
    columns = [
        *(flags >> bit & 1 for bit in range(N_FLAGS)),
        chars,
        chars / n_nodes,
        link_density,
        mean_text_length,
        page_fraction,
        body_fraction,
        forest.below(forest.has(CONTROL)) / np.maximum(n_text_nodes, 1),
        has_headline,
        forest.above(np.ones(len(nodes), bool)),
        in_headline,
        in_boilerplate,
        in_header,
        forest.above(forest.has(ITEM)),
        forest.above(forest.has(ARTICLE)),
        forest.above(forest.has(ARTICLE) & has_headline),
        forest.above(forest.has(NAMED_CONTENT)),
        forest.below(forest.has(ARTICLE))[root] > 0,
        forest.below(has_headline_and_body)[root] - forest.above(has_headline_and_body),
        forest.above(~has_headline_and_body),
        is_headline.cumsum() - (is_headline.cumsum() - is_headline)[root],
        n_children[container],
        prev_sibling_chars[element],
        chars[next_sibling] * has_next_sibling,
        chars / np.maximum(chars[container], 1),
        (nonlink_offset - nonlink_offset[root]) / np.maximum(nonlink_chars[root], 1),
        *(
            feature[ancestor]
            for ancestor in (container, parent[container])
            for feature in (link_density, mean_text_length, body_fraction)
        ),
    ]
    return np.array(columns, np.float32).T


def _find_headlines(
    forest: Forest, page: np.ndarray, nonlink_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of each page's likeliest headline, preferring the first in-article ``h1``."""
    in_boilerplate = forest.above(forest.has(FURNITURE | NAMED_FURNITURE)) > 0
    in_article = forest.above(forest.has(ARTICLE | NAMED_CONTENT)) > 0
    in_banner = (forest.above(forest.has(HEADER)) > 0) & ~in_article
    scores = (
        3 * forest.has(HEADLINE)
        + in_article
        + 2 * (nonlink_chars > 0)
        - 2 * in_boilerplate
        - 4 * in_banner
    )
    headings = np.flatnonzero(forest.has(HEADLINE | HEADING))
    ranked = headings[np.lexsort((-scores[headings], page[headings]))]
    is_headline = np.zeros(len(page), bool)
    is_headline[ranked[np.diff(page[ranked], prepend=-1) > 0]] = True
    return is_headline
