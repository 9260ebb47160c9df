"""Parse HTML into leaf blocks: runs of text between block-level tags, with their ancestors."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that delimit a block. All others are treated as inline.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup label legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)

# Elements whose content is not rendered as page text.
NON_CONTENT_TAGS = frozenset(
    """audio canvas iframe noembed noframes noscript object script select style svg template
    textarea title video""".split()
)

# The open elements that each start tag implicitly closes in HTML, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# The attribute that marks main text in labelled pages; the value "no" excludes a nested element.
LABEL_ATTRIBUTE = "data-main-text"

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``traits`` holds its own and its ancestors' tags and name tokens."""

    tag: str
    parent: "Element | None"
    names: tuple[str, ...] = ()
    traits: frozenset[str] = frozenset()
    is_hidden: bool = False
    is_labelled_main: bool = False
    has_blocks: bool = False

    def text_holder(self) -> "Element":
        """Return this element, or a CSS-style anonymous box for text between its child blocks."""
        if not self.has_blocks:
            return self
        return Element(
            "text", self, (), self.traits, self.is_hidden, self.is_labelled_main
        )


@dataclass(slots=True)
class TextBlock:
    """A whitespace-normalised run of text, its containing element and its link character count."""

    text: str
    element: Element
    link_chars: int


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible, non-empty blocks in order, tolerating unbalanced tags."""
    parser = _TextBlockParser()
    # HTML treats marked sections as comments, but some Python versions raise an error on them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _TextBlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.current = Element("body", None)
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.link_holder: Element | None = None
        self.unseen: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in NON_CONTENT_TAGS:
            self.unseen.append(tag)
        elif self.unseen:
            return
        elif tag in BLOCK_TAGS:
            while (
                self.current.tag == "p"
                or self.current.tag in IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.end_block()
                self._leave()
            self.current.has_blocks = True
            self.end_block()
            self._enter(tag, dict(attrs))
        elif tag == "a":
            self.link_holder = self.current if "href" in dict(attrs) else None
        elif tag in ("br", "hr"):
            self.pieces.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in self.unseen:
            while self.unseen.pop() != tag:
                pass
        elif self.unseen:
            return
        elif tag in BLOCK_TAGS:
            self.end_block()
            while self.open_tags[tag] and self._leave() != tag:
                pass
        elif tag == "a":
            self.link_holder = None

    def handle_data(self, data: str) -> None:
        if not (self.unseen or self.current.is_hidden):
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.link_holder else 0

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    TextBlock(text, self.current.text_holder(), self.link_chars)
                )
            self.pieces, self.link_chars = [], 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent, names = self.current, ()
        is_hidden = parent.is_hidden
        is_main = parent.is_labelled_main
        if attributes:
            raw_names = " ".join(
                attributes.get(name) or "" for name in _NAMING_ATTRIBUTES
            )
            if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            ):
                is_hidden = True
            # Strip a trailing "s" so that singular and plural names match.
            names = tuple(
                token.lower().removesuffix("s")
                for token in _NAME_TOKEN_PATTERN.findall(raw_names)
            )
            if LABEL_ATTRIBUTE in attributes:
                is_main = attributes[LABEL_ATTRIBUTE] != "no"
        own_traits = {f"<{tag}>", *names}
        traits = (
            parent.traits if own_traits <= parent.traits else parent.traits | own_traits
        )
        self.current = Element(tag, parent, names, traits, is_hidden, is_main)
        self.open_tags[tag] += 1

    def _leave(self) -> str:
        closed_element, self.current = self.current, self.current.parent
        self.open_tags[closed_element.tag] -= 1
        if self.link_holder is closed_element:
            self.link_holder = None
        return closed_element.tag
