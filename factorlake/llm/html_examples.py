"""Synthetic pages with varied layouts and ground-truth article text, used to train the default extractor."""

from __future__ import annotations

import random
from collections.abc import Sequence

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = (
    "ad adbox ads adsbygoogle adslot advert advertisement advertising alert aside banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright disclaimer feedback foot footer gdpr header imprint "
    "login masthead menu modal nav navbar navigation newsletter notice overlay pagination popup promo rail recommended "
    "related-posts share sharing side-bar sidebar signup social sponsor sponsored subscribe teasers toolbar topbar "
    "trending"
).split()
_COMMENT_NAMES = (
    "comments comment comment-list commentlist replies reply respond responses".split()
)
_ARTICLE_NAMES = "article entry post story content main-content post-body entry-content blog text".split()
# Names that layouts use for both articles and boilerplate.
_NEUTRAL_NAMES = "container wrapper row col inner box block page widget widget-container module".split()
_SECTION_NAMES = (
    "introduction methods results discussion related-work summary references".split()
)
_LAYOUT_NAMES = "sidebar-left sidebar-right menu-closed nav-fixed ads-enabled".split()


class _PageBuilder:
    """Generates one random page and records its article text in ``blocks``."""

    def __init__(self, rng: random.Random) -> None:
        self._rng, self._count, self.blocks = rng, 0, []
        self._semantic = rng.random() < 0.55
        self._named = rng.random() < 0.75
        self._rank = rng.choice([1] * 8 + [2, 3])

    def _maybe(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _words(self, min_words: int, max_words: int, period_prob: float = 0) -> str:
        self._count += 1
        return (
            f"w{self._count}"
            + " word" * (self._rng.randint(min_words, max_words) - 1)
            + "." * self._maybe(period_prob)
        )

    def _box(
        self,
        inner_html: str,
        class_names: Sequence[str] = _NEUTRAL_NAMES,
        tags: str = "div",
    ) -> str:
        tag = self._rng.choice(tags.split()) if self._semantic else "div"
        has_class = self._named and (tag == "div" or self._maybe(0.4))
        return f"<{tag} class='{self._rng.choice(class_names) * has_class}'>{inner_html}</{tag}>"

    def _prose(self, max_words: int) -> str:
        return "".join(
            f"<p>{self._words(3, max_words, 0.8)}</p>"
            for _ in range(self._rng.choice((1, 1, 2)))
        )

    def _links(self) -> str:
        links = [
            f"<a href=x>{self._words(1, self._rng.choice((2, 9)))}</a>"
            for _ in range(self._rng.randint(2, 6))
        ]
        tag = self._rng.choice(["ul", "div", "p"])
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if tag == "ul"
            else f"<{tag}>{' '.join(links)}</{tag}>"
        )

    def _furniture(self, within_article: bool = False) -> str:
        if self._maybe(0.3) or not (self._semantic or self._named):
            return self._box(
                self._links() if within_article or self._maybe(0.6) else self._prose(30)
            )
        if self._maybe(0.1):
            return f"<form>{self._prose(12) * self._maybe(0.5)}<label>{self._words(1, 3)}</label><input></form>"
        inner_html = self._rng.choice(
            [self._links(), self._prose(70), self._prose(70), self._words(1, 20, 0.5)]
        )
        return self._box(
            inner_html,
            _BOILERPLATE_NAMES,
            "nav aside footer" + " div" * 6 * self._named,
        )

    def _comments(self) -> str:
        if self._semantic and self._maybe(0.3):
            return f"<section><article>{self._prose(90)}</article></section>"
        heading = "<h3>3 Comments</h3>" * (self._maybe(0.4) or not self._named)
        class_names = _NEUTRAL_NAMES if heading and self._maybe(0.5) else _COMMENT_NAMES
        posts = (
            self._box(self._prose(90), class_names, "div article")
            for _ in range(self._rng.randint(1, 3))
        )
        return self._box(
            heading.replace("h3", self._rng.choice(["h1", "h2", "h3"]))
            + "".join(posts),
            class_names,
        )

    def _content(
        self, tag: str, min_words: int, max_words: int, period_prob: float
    ) -> str:
        self.blocks.append(text := self._words(min_words, max_words, period_prob))
        inline = self._rng.choice(
            ["a href=x", "b", "em", "span", "code", "br"]
            if text.count(" ") > 3
            else ["b", "i"]
        )
        if self._maybe(0.35):
            text = text.replace(
                " word word",
                f" <{inline}>word word</{inline.split()[0]}>".replace("</br>", ""),
                1,
            )
        return f"<{tag}>{text}</{tag}>" if tag else f"{text}<br><br>"

    def _paragraphs(self, tag: str) -> str:
        word_ranges = [
            self._rng.choice([(1, 8), (8, 80), (8, 80)])
            for _ in range(self._rng.randint(1, 3))
        ]
        return "".join(
            self._content(tag, *word_range, 0.85) for word_range in word_ranges
        )

    def _section(self, tag: str) -> str:
        style = self._rng.choice(
            [
                "furniture",
                "furniture",
                "heading",
                "section",
                "ul",
                "table",
                "pre",
                "blockquote",
            ]
        )
        if style == "furniture":
            opening = self._furniture(within_article=True)
        elif style in ("ul", "table"):
            items = "".join(
                self._content("li" if style == "ul" else "td", 1, 9, 0.2)
                for _ in range(3)
            )
            opening = (
                f"<ul>{items}</ul>"
                if style == "ul"
                else f"<table><tbody><tr>{items}</tr></tbody></table>"
            )
        else:
            block_tag = (
                style
                if style in ("pre", "blockquote")
                else f"h{self._rank + self._rng.randint(1, 2)}"
            )
            opening = self._content(block_tag, 1, 7, 0.1)
        if style in ("ul", "table", "pre", "blockquote") and self._maybe(0.5):
            return opening
        section = opening + self._paragraphs(tag)
        return (
            self._box(section, _SECTION_NAMES, "div section")
            if style == "section"
            else section
        )

    def _article(self) -> str:
        tag = self._rng.choice(["p"] * 8 + ["", "div"])
        if self._maybe(0.1):
            return self._box(
                self._content(tag, 20, 80, 0.9) + self._paragraphs(tag),
                _ARTICLE_NAMES,
                "article div",
            )
        header = self._content(f"h{self._rank}", 1, 12, 0.15)
        if self._maybe(0.25):
            header = self._box(
                header,
                ["entry-header", "post-header", "article-header", "title"],
                "header div",
            )
        if self._semantic and self._maybe(0.08):
            return f"<main>{header}{''.join(f'<article>{self._paragraphs(tag)}</article>' for _ in range(3))}</main>"
        body = self._content(tag, 20, 80, 0.9) + self._paragraphs(tag)
        body += "".join(self._section(tag) for _ in range(self._rng.randint(0, 3)))
        for _ in range(self._rng.choice((0, 0, 1, 2))):
            body = self._box(body, _ARTICLE_NAMES + _NEUTRAL_NAMES)
        body += self._rng.choice(
            ["", "", "", self._furniture(within_article=True), self._comments()]
        )
        return self._box(
            header + body,
            [*_ARTICLE_NAMES, "post comments-open", "widget"],
            "article article main div",
        )

    def _stray(self) -> str:
        """Generate boilerplate that can only be identified by its position on the page."""
        heading = (
            f"<{(tag := self._rng.choice(['h1', 'h3', 'h4']))}>{self._words(1, 2)}</{tag}>"
            * self._maybe(0.3)
        )
        if self._semantic and self._maybe(0.4):
            return f"<article>{self._prose(90)}</article>"
        return self._box(
            heading + self._prose(45) if self._maybe(0.6) else self._words(1, 6, 0.2)
        )

    def html(self) -> str:
        if self._maybe(0.06):
            return self._content(self._rng.choice(["", "p", "div"]), 1, 9, 0.4)
        masthead = self._box(
            f"<h1>{self._words(1, 3)}</h1>{self._furniture()}",
            ["header", "masthead"],
            "header div",
        )
        before = [masthead] * self._maybe(0.3) + [
            self._furniture() for _ in range(self._rng.randint(0, 2))
        ]
        before += [self._box(self._words(1, 5))] * self._maybe(0.2)
        after = [self._stray()] * self._maybe(0.5) + [self._comments()] * self._maybe(
            0.3
        )
        after += [self._furniture() for _ in range(self._rng.randint(0, 3))]
        page = self._article()
        if self._maybe(0.35):
            page = self._box(
                page + "".join(after[:1]), _NEUTRAL_NAMES + _LAYOUT_NAMES, "div main"
            )
            after = after[1:]
        if self._maybe(0.08):
            return f"<table><tr><td>{''.join(before)}<td>{page}<td>{''.join(after)}</table>"
        page = "".join([*before, page, *after])
        return self._rng.choice(
            [page] * 6
            + [f"<form>{page}</form>", f"<nav>{page}", self._box(page, _LAYOUT_NAMES)]
        )


def generate_synthetic_pages(count: int = 2500, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, article_text)`` pairs, with and without semantic elements and descriptive class names."""
    rng = random.Random(seed)
    builders = [_PageBuilder(rng) for _ in range(count)]
    return [(builder.html(), "\n\n".join(builder.blocks)) for builder in builders]
