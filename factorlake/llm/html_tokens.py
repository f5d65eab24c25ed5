"""Tokenize a page into a flat sequence of tags and text blocks, each with the features used to score it.

The parser tolerates unclosed and unmatched tags and runs in linear time. It drops only content that is never displayed
as text: scripts, styles, controls, media and hidden elements. Classifying the rest as article or boilerplate is left to
the model.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Element names by their role in HTML.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ITEM_TAGS = frozenset("li dt dd td th caption".split())
_NON_TEXT_TAGS = frozenset(
    "dialog template button select svg canvas object audio video".split()
)
_PARAGRAPH_CHILD_TAGS = (
    _INLINE_TAGS | _VOID_TAGS | frozenset("button select svg".split())
)
# Region tags add context to all their descendants. Header tags never count as standalone sections.
_REGION_TAGS = frozenset("article main nav aside header footer form menu".split())
_HEADER_TAGS = _HEADING_TAGS | frozenset("header hgroup".split())

# Classes with these prefixes describe the page's layout or topic, not the element.
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Full headings and labels that start a boilerplate section, in English, German, French and Spanish.
_BOILERPLATE_HEADING_RE = re.compile(
    r"(?:\d+ (?:comments?|replies|responses)|(?:reader |user )?comments|leave a (?:comment|reply)|advertisements?"
    r"|related (?:articles|posts|stories)|(?:\d+ )?(?:kommentare|commentaires|comentarios))(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_MARKUP_RE = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects very long integer strings. Eight digits already exceed the Unicode range.
_LONG_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_PARTS_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}

# Maximum number of features a token inherits from its nearest ancestors.
_MAX_CONTEXT = 32
# Minimum number of non-link words for an element with a top-level heading to count as a standalone article.
_STORY_WORDS = 20

Features = tuple[str, ...]


class Token(NamedTuple):
    """A tag, or a block with its ``text`` and word count. ``context`` holds features inherited from enclosing elements."""

    context: Features
    own: Features
    depth: int
    words: int = 0
    text: str | None = None

    @property
    def is_declared(self) -> bool:
        """Whether this token is inside an ``<article>`` that contains a top-level heading."""
        return "article titled" in self.context


@dataclass(eq=False, slots=True)
class _Element:
    name: str
    parent: _Element | None
    depth: int = 0
    naming: Features = ()
    unseen: bool = False
    in_link: bool = False
    in_code: bool = False
    in_article: bool = False
    closed: bool = False
    links_home: bool = False
    words: int = 0
    titled: bool = False
    context: Features = ()


class _Event(NamedTuple):
    element: _Element
    tag: str
    text: str = ""


def _is_self_closing(attributes: str) -> bool:
    """Check for a trailing slash that is not part of an unquoted attribute value."""
    return attributes == "/" or attributes.endswith(('"/', "'/", " /"))


def _scan(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(event, name, content)`` for text and opening and closing tags, skipping comments, scripts and styles."""
    pos = 0
    while tag := _MARKUP_RE.search(page, pos):
        if tag.start() > pos:
            yield "text", "", page[pos : tag.start()]
        pos, name = tag.end(), (tag[2] or "").lower()
        if name in _RAW_TEXT_TAGS and not tag[1] and not _is_self_closing(tag[3]):
            pos = _RAW_TEXT_END_PATTERNS[name].search(page, pos).end()
        elif name:
            yield "close" if tag[1] else "open", name, tag[3]
    yield "text", "", page[pos:]


def _create_element(name: str, raw_attributes: str, parent: _Element) -> _Element:
    element = _Element(
        name,
        parent,
        parent.depth + 1,
        (),
        parent.unseen or name in _NON_TEXT_TAGS,
        parent.in_link,
    )
    element.in_article = parent.in_article or name == "article"
    element.in_code = parent.in_code or name in ("pre", "code")
    if not raw_attributes:
        return element
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_RE.findall(raw_attributes)
    }
    element.in_link |= name == "a" and "href" in attributes
    parent.links_home |= attributes.get("href") == "/"
    if name not in ("html", "body"):
        aria_hidden = (
            attributes.get("aria-hidden") == "true" and name not in _INLINE_TAGS
        )
        element.unseen |= (
            aria_hidden
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
        )
        # Heading ids only repeat the heading text, and classes inside code blocks are for syntax highlighting.
        keys = (
            ()
            if parent.in_code
            else ("class", "role") if name in _HEADING_TAGS else ("class", "role", "id")
        )
        names = [
            word
            for key in keys
            for word in attributes.get(key, "").split()
            if not word.startswith(_MODIFIER_CLASS_PREFIXES)
        ]
        element.naming = tuple(
            f".{part.lower()}"
            for word in names
            for part in _NAME_PARTS_RE.findall(word)
        )
        if _BOILERPLATE_HEADING_RE.fullmatch(attributes.get("aria-label", "")):
            element.naming += ("announced",)
    return element


def _parse(page: str) -> tuple[list[_Element], list[_Event]]:
    """Parse a page into its elements (parents first) and its visible tag and text events, each linked to its element."""
    current = _Element("", None)
    elements, events, open_counts = [current], [], Counter()

    def close_element(name: str) -> None:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            if closed.name == name:
                closed.closed = True
                return events.append(_Event(closed, f"/{name}"))

    for event, name, content in _scan(page):
        if event == "text":
            events.append(
                _Event(
                    current, "", html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", content))
                )
            )
        elif event == "close" and open_counts[name]:
            close_element(name)
        elif event == "close":
            elements.append(_create_element(name, "", current))
            events.append(_Event(elements[-1], f"/{name}"))
        else:
            if (
                open_counts["p"]
                and name not in _PARAGRAPH_CHILD_TAGS
                and (current.name == "p" or not current.unseen)
            ):
                close_element("p")
            if name == current.name and name in _ITEM_TAGS:
                close_element(name)
            if name not in _VOID_TAGS and not _is_self_closing(content):
                current = _create_element(name, content, current)
                elements.append(current)
                open_counts[name] += 1
            events.append(_Event(current, name))
    return elements, [event for event in events if not event.element.unseen]


def _get_element_features(element: _Element) -> Features:
    """Return an element's context features. Elements with a title may wrap the article, so they get separate features."""
    name, parent = element.name, element.parent
    if element.titled and not element.closed and name not in ("article", "main"):
        return ()
    is_nested = (name in ("article", "header") and parent.in_article) or (
        name == "header" and bool(parent.naming)
    )
    features = element.naming + ("inner " * is_nested + name,) * (name in _REGION_TAGS)
    return (
        tuple(f"{feature} titled" for feature in features)
        if element.titled
        else features
    )


def _annotate_elements(elements: Sequence[_Element], events: Sequence[_Event]) -> None:
    """Count words per element, mark elements containing a top-level heading, and propagate features to descendants."""
    elements_with_text = {elements[0]}
    for element, _, text in events:
        if not (words := text.split()):
            continue
        element.words += len(words) * (not element.in_link)
        if (
            element.name in _HEADING_TAGS
            and element.parent not in elements_with_text
            and _BOILERPLATE_HEADING_RE.fullmatch(" ".join(words))
        ):
            element.parent.naming += ("announced",)
        while element not in elements_with_text:
            elements_with_text.add(element)
            element = element.parent
    headings = [
        node
        for node in elements
        if node.name in _HEADING_TAGS
        and node in elements_with_text
        and not node.links_home
    ]
    top_heading_tag = min((heading.name for heading in headings), default=None)
    for heading in headings:
        heading.titled = heading.name == top_heading_tag
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.titled |= element.titled
    for element in elements[1:]:
        element.context = element.parent.context
        if features := _get_element_features(element):
            element.context = tuple(dict.fromkeys((*element.context, *features)))[
                -_MAX_CONTEXT:
            ]


def _build_block_token(text_events: Sequence[_Event], position: str) -> Token | None:
    """Build a token from the text between two block boundaries, or return ``None`` if it has no words."""
    text = b" ".join(
        "".join(event.text for event in text_events).encode().split()
    ).decode()
    if not (n_words := len(text.split())):
        return None
    parents = [event.element for event in text_events if event.text.strip()]
    block = parents[0]
    while block.name in _INLINE_TAGS:
        block = block.parent
    link_chars = sum(
        len(event.text.strip()) for event in text_events if event.element.in_link
    )
    kind = "title" if block.titled and block.name in _HEADING_TAGS else block.name
    link_density_bin = round(3 * link_chars / len(text))
    features = (
        f"in {kind}",
        f"links {link_density_bin}",
        f"links {link_density_bin} in {kind}",
        f"size {min(n_words.bit_length(), 6)}",
    )
    features += position, f"in {kind} {position}", f"stop {text[-1] in '.!?'}"
    return Token(
        (parents[0] if len(set(parents)) == 1 else block).context,
        features,
        block.depth,
        n_words,
        text,
    )


def tokenize_page(page: str) -> list[Token]:
    """Return a page's tokens in order. A block is emitted after its inline tags; two consecutive ``<br>`` tags end it."""
    elements, events = _parse(page)
    _annotate_elements(elements, events)
    tokens, text_events, after_break = [], [], False
    position = "before the title" if elements[0].titled else "without a title"
    for event in [*events, _Event(elements[0], "end")]:
        element, tag, text = event
        if not tag:
            text_events.append(event)
            after_break = after_break and not text.strip()
            continue
        if tag == "br" and not after_break:
            text_events.append(event._replace(text=" "))
            after_break = True
        elif text_events and (tag == "br" or tag.lstrip("/") not in _INLINE_TAGS):
            tokens += filter(None, [_build_block_token(text_events, position)])
            text_events = []
        features = (tag,)
        if element.titled and tag.lstrip("/") == element.name:
            if element.name in _HEADING_TAGS and tag == element.name:
                position = (
                    "after another title"
                    if position == "after a story"
                    else "after the title"
                )
            elif element.name not in _HEADER_TAGS and element.words >= _STORY_WORDS:
                features += ("around a story",)
                position = "after a story" if tag != element.name else position
        tokens.append(Token(element.context, (*features, position), element.depth))
    return tokens
