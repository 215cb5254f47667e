"""Synthetic training pages in common web layouts, with main text labelled by construction.

Crawled pages can be labelled automatically only if they use semantic markup, which is where a model
is needed least. These pages cover the harder cases: generic containers, misleading class names and
boilerplate inside articles. They use placeholder text, since no feature depends on the wording.
"""

import random
from collections.abc import Callable

from tillhouse.llm.html.dom import CONTENT_NAMES, BOILERPLATE_NAMES

MAIN_WORD, OTHER_WORD = "story", "other"


class SyntheticPage:
    """A random page with a consistent markup style: semantic tags, class names, both or neither."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._uses_tags, self._uses_names = self._chance(0.5), self._chance(0.65)
        self._paragraph_words = self._random.choice([12, 30, 60, 150])
        self._paragraph_tag = self._random.choice(["p"] * 6 + ["div", "br"])

    def html(self) -> str:
        """Generate the HTML, using ``MAIN_WORD`` for main text and ``OTHER_WORD`` elsewhere."""
        column = self._some(0.2, self._links) + self._article()
        column += self._some(
            0.35, self._advert, self._teasers, self._comments, self._form
        )
        if self._chance(0.5):
            column = self._box(column, "main", CONTENT_NAMES)
        body = self._some(0.2, self._sidebar) + column + self._some(0.4, self._sidebar)
        if self._chance(0.5):
            body = self._box(
                body, "div", self._random.choice([CONTENT_NAMES, ["sidebar"], []])
            )
        header = self._some(0.3, self._notice) + self._some(
            0.7, self._banner, self._menu
        )
        footer = self._some(0.85, self._footer) + self._some(0.2, self._notice)
        page = header + self._some(0.3, self._advert) + body + footer
        return self._box(page, "div", []) if self._chance(0.3) else page

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, max_words: int, word: str = OTHER_WORD) -> str:
        return " ".join([word] * self._random.randint(1, max_words))

    def _link(self, max_words: int, word: str = OTHER_WORD) -> str:
        return f"<a href=/>{self._words(max_words, word)}</a>"

    def _box(
        self, content: str, tag: str, class_names: list[str], explicit: bool = False
    ) -> str:
        tag = tag if self._uses_tags and self._chance(0.85) else "div"
        has_class = class_names and (
            explicit or self._uses_names and self._chance(0.85)
        )
        return f'<{tag} class="{self._random.choice(class_names) if has_class else ""}">{content}</{tag}>'

    def _article(self) -> str:
        level = self._random.choice([1, 1, 1, 1, 2])
        title = (
            self._link(12, MAIN_WORD)
            if self._chance(0.05)
            else self._words(12, MAIN_WORD)
        )
        headline = f"<h{level}>{title}</h{level}>" if self._chance(0.9) else ""
        if headline and self._chance(0.2):
            headline = self._box(headline, "header", ["entry-header"])
        max_blocks = self._random.choice([0, 2, 5, 10, 25])
        body = self._paragraph() + self._several(0, max_blocks, self._block)
        if self._chance(0.4):
            body = self._box(body, "div", CONTENT_NAMES)
        boilerplate = self._some(
            0.12, self._links, self._inset, self._teasers, self._comments
        )
        return self._box(headline + body + boilerplate, "article", CONTENT_NAMES)

    def _block(self) -> str:
        if self._chance(0.65):
            return self._paragraph()

        def build_element(tag: str, max_words: int = 15) -> str:
            return f"<{tag}>{self._words(max_words, MAIN_WORD)}</{tag}>"

        def build_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: build_element('td', 4))}</tr>"

        builders = [
            lambda: build_element("h2", 8) + self._paragraph(),
            lambda: f"<section>{build_element('h2', 8)}{self._several(1, 4, self._paragraph)}</section>",
            lambda: f"<div>{self._several(1, 4, self._paragraph)}</div>",
            lambda: f"<ul>{self._several(1, 5, lambda: build_element('li', self._paragraph_words))}</ul>",
            lambda: f"<blockquote>{self._paragraph()}</blockquote>",
            lambda: f"<table>{self._several(1, 3, build_row)}</table>",
            lambda: f"<figure><img>{build_element('figcaption')}</figure>",
            lambda: build_element("pre", 40),
            self._inset,
            self._inset,
            self._links,
        ]
        return self._random.choice(builders)()

    def _paragraph(self) -> str:
        text = self._words(self._paragraph_words, MAIN_WORD)
        if self._chance(0.2):
            text += f" {self._link(4, MAIN_WORD)} {self._words(10, MAIN_WORD)}"
        tag = self._paragraph_tag
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _inset(self) -> str:
        """Generate in-article boilerplate that differs from nearby paragraphs only in markup."""
        content = self._blurb(60)
        if self._uses_tags and self._chance(0.5):
            return f"<aside>{content}</aside>"
        return self._box(content, "div", BOILERPLATE_NAMES, explicit=True)

    def _blurb(self, max_words: int) -> str:
        text = self._words(max_words) + self._some(0.3, lambda: f" {self._link(3)}")
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _link_list(self, max_words: int) -> str:
        return f"<ul>{self._several(2, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _links(self) -> str:
        links = self._some(0.3, lambda: self._words(2))
        links += self._several(2, 6, lambda: f" {self._link(3)}")
        return self._box(links, "div", BOILERPLATE_NAMES)

    def _menu(self) -> str:
        items = self._link_list(2) if self._chance(0.7) else self._links()
        return self._box(items, "nav", BOILERPLATE_NAMES)

    def _banner(self) -> str:
        site_name = self._link(3) if self._chance(0.6) else self._words(3)
        logo = (
            f"<h1>{site_name}</h1>" if self._chance(0.25) else f"<div>{site_name}</div>"
        )
        extras = self._some(0.4, lambda: self._blurb(12), self._menu)
        return self._box(logo + extras, "header", ["header", "masthead"])

    def _notice(self) -> str:
        button = self._some(0.6, lambda: "<button></button>")
        return self._box(self._blurb(60) + button, "div", BOILERPLATE_NAMES)

    def _advert(self) -> str:
        content = self._link(12) if self._chance(0.4) else self._blurb(25)
        return self._box(content, "div", BOILERPLATE_NAMES)

    def _form(self) -> str:
        return f"<form>{self._blurb(20)}<label>{self._words(3)}</label><input></form>"

    def _title(self) -> str:
        return self._some(0.7, lambda: f"<h3>{self._words(3)}</h3>")

    def _teasers(self) -> str:
        def build_teaser() -> str:
            return self._box(
                f"<h3>{self._link(9)}</h3>{self._blurb(30)}", "article", []
            )

        content = (
            self._link_list(10)
            if self._chance(0.6)
            else self._several(2, 4, build_teaser)
        )
        return self._box(self._title() + content, "section", BOILERPLATE_NAMES)

    def _sidebar(self) -> str:
        def build_about_widget() -> str:
            return self._box(self._title() + self._blurb(70), "div", BOILERPLATE_NAMES)

        widgets = self._teasers() + self._some(
            0.4, build_about_widget, self._advert, self._form
        )
        return self._box(widgets, "aside", BOILERPLATE_NAMES)

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        build_author = self._link if self._chance(0.5) else self._words
        max_words = self._random.choice([20, 60, 120])

        def build_comment() -> str:
            text = self._several(1, 2, lambda: f"<p>{self._words(max_words)}</p>")
            return self._box(
                f"<div>{build_author(4)}</div>{text}", tag, ["comment", "comment-body"]
            )

        content = (
            self._title()
            + self._several(1, 7, build_comment)
            + self._some(0.4, self._form)
        )
        return self._box(content, "section", BOILERPLATE_NAMES)

    def _footer(self) -> str:
        content = self._some(0.5, self._menu) + self._several(
            1, 2, lambda: self._blurb(35)
        )
        return self._box(content, "footer", BOILERPLATE_NAMES)
