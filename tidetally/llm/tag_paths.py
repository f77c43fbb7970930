"""Parses HTML, including malformed markup, into text blocks and their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from enum import Enum, auto
from html import unescape

# Every alternative also terminates at the end of input, which keeps scanning linear.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*)
             (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Element categories, based on the HTML standard.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym audio b bdi bdo big button canvas cite code data del dfn em font i ins kbd"
    " label mark nobr object picture q rp rt ruby s samp select small span strike strong sub sup"
    " svg template time tt u var video".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_IMPLICITLY_CLOSED_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*_HEADING_TAGS, "p"], _HEADING_TAGS),
}
# Boilerplate indicators: tags, ARIA roles, and words in class names and ids.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog fieldset footer label menu nav object select svg template"
    " video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright disqus footer gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies reply share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar".split()
)


class Role(Enum):
    """Classification of an element based on its own markup."""

    PLAIN = auto()
    ARTICLE = auto()
    FURNITURE = auto()
    # Possible boilerplate: the name suggests it, but whole-page wrappers often use such names too.
    SUSPECT = auto()


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root, with the number of `elements` at that path.

    Elements with the same tag and classes share a path. Anonymous divs and cells that contain other
    blocks each get their own, because nothing else distinguishes the regions of such a layout.
    """

    parent: TagPath | None = field(repr=False)
    tag: str
    role: Role = Role.PLAIN
    in_article: bool = False
    is_nameless_box: bool = False
    elements: int = 0


@dataclass
class Block:
    """Text between block boundaries. `linked` is the number of its characters inside links."""

    path: TagPath
    text: str
    linked: int


class Page:
    """A parsed page, with `blocks` in document order and `paths` ordered parent before child."""

    def __init__(self, html: str) -> None:
        self.paths = [TagPath(None, "body")]
        self.blocks: list[Block] = []
        self._known: dict[tuple, TagPath] = {}
        # Stack of open elements: (tag, path for its text, whether to skip that text).
        self._open: list[tuple[str, TagPath, bool]] = [("body", self.paths[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._line_start = 0
        for text, tag, attributes in _tokenize_html(html):
            self._add_text(text)
            if not tag or tag in _IGNORED_TAGS:
                continue
            if attributes is None:
                self._end(tag)
            else:
                self._start(tag, attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            text = (
                unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            if self._open_tags["a"]:
                self._linked += len(" ".join(text.split()))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._break_line()
            return
        if self._breaks(tag):
            self._end_block()
            self._end("p")
            while self._open[-1][1].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._end(self._open[-1][1].tag)
        if tag == "hr" or attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            return
        if self._breaks(tag):
            self._separate_box()
        _, path, skip_text = self._open[-1]
        role, names = _classify_element(tag, attributes, path.in_article)
        if self._breaks(tag):
            path = self._path(path, tag, role, names)
        elif role is Role.FURNITURE:
            skip_text = True
        elif role is Role.SUSPECT and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            skip_text = True
        self._open.append((tag, path, skip_text))
        self._open_tags[tag] += 1

    def _break_line(self) -> None:
        """Treat a line break as whitespace, ending the block if it creates a blank line."""
        line = "".join(self._pieces[self._line_start :])
        if self._line_start and not line.strip():
            self._end_block()
        self._add_text(" ")
        self._line_start = len(self._pieces)

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. Unmatched end tags are ignored."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._breaks(self._open[-1][0]):
                self._end_block()
            self._open_tags[self._open.pop()[0]] -= 1

    def _breaks(self, tag: str) -> bool:
        return tag not in _INLINE_TAGS and not self._open[-1][2]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1][1], text, min(self._linked, len(text)))
            )
        self._pieces, self._linked, self._line_start = [], 0, 0

    def _path(
        self, parent: TagPath, tag: str, role: Role, names: frozenset[str]
    ) -> TagPath:
        key = (parent, tag, role, names)
        if key not in self._known:
            in_article = parent.in_article or role is Role.ARTICLE
            is_anonymous_container = (
                tag in ("div", "td") and not names and not in_article
            )
            self._known[key] = TagPath(
                parent, tag, role, in_article, is_anonymous_container
            )
            self.paths.append(self._known[key])
        self._known[key].elements += 1
        return self._known[key]

    def _separate_box(self) -> None:
        """Give the current element its own path if it is an anonymous container."""
        tag, shared_path, skip_text = self._open[-1]
        if shared_path.is_nameless_box and tag == shared_path.tag:
            shared_path.elements -= 1
            self.paths.append(replace(shared_path, is_nameless_box=False, elements=1))
            self._open[-1] = tag, self.paths[-1], skip_text


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield each text fragment, the next tag if any, and its attributes if it is a start tag."""
    position = 0
    while markup := _MARKUP.search(html, position):
        text = html[position : markup.start()]
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if tag in _SKIPPED_TAG_END_PATTERNS and not markup["closing"]:
            if not markup["attributes"].endswith("/"):
                position = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position).start()
            tag = ""
        yield text, tag, None if markup["closing"] else markup["attributes"]
    yield html[position:], "", None


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[Role, frozenset[str]]:
    """Return an element's role and the set of its class names and id."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = frozenset(f"{attrs.get('class', '')} {attrs.get('id', '')}".split())
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    aria_role = attrs.get("role", "").lower()
    hidden = "hidden" in attrs or _INVISIBLE.search(attrs.get("style", ""))
    # A header inside an article holds the headline, so it is not boilerplate.
    is_page_header = not in_article and (tag == "header" or "header" in words)
    if hidden or tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES:
        return Role.FURNITURE, names
    if tag == "main" or aria_role == "main":
        return Role.ARTICLE, names
    if tag == "form" or is_page_header or words & _BOILERPLATE_WORDS:
        return Role.SUSPECT, names
    return (Role.ARTICLE if tag == "article" else Role.PLAIN), names
