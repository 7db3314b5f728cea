"""Tokenize HTML into the start and end tags of block elements and the text between them.

Each token is a hash that includes its DOM path, so the same tag or text yields different tokens at different paths.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?![\w-]).*?(?:</\1\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)

# Block-level elements, void elements, and elements implicitly closed by a sibling's start tag.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id and role attributes, that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe label menu nav noscript object select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar social "
    "sponsor sponsored subscribe toolbar".split()
)


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element. `holder` is the element itself if block-level, otherwise its nearest block-level ancestor."""

    tag: str
    parent: "Element | None" = None
    holder: "Element | None" = None
    path: int = 0
    in_article: bool = False
    in_link: bool = False
    is_hidden: bool = False
    is_furniture: bool = False
    holds_story: bool = False

    @property
    def start_token(self) -> int:
        return self.path + 1

    @property
    def end_token(self) -> int:
        return self.path + 3


@dataclass
class Block:
    """A text block with its enclosing block element (`holder`) and its non-link character count (`prose`)."""

    token: int
    text: str
    holder: Element
    prose: int


@dataclass
class Page:
    """A parsed page's tokens, text blocks and block elements, each in document order."""

    tokens: list[int] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def is_tag_token(token):
    """Return whether a token represents a tag (odd) rather than text (even). Accepts an integer or a Column."""
    return token % 2 == 1


def parse_page(source: str) -> Page:
    """Parse any string as HTML. Unmatched end tags are ignored, and unclosed elements are closed with their parents."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(source):
        if match.start() > position:
            parser.add_text(source[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(source[position:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        self.current = Element("")
        self.current.holder = self.current
        self.page = Page(elements=[self.current])
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0

    def add_text(self, raw_text: str) -> None:
        if not self.current.is_hidden:
            self.parts.append(html.unescape(raw_text))
            self.linked += len(self.parts[-1]) * self.current.in_link

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            while (
                self.current.holder.tag == "p"
                or self.current.holder.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(self.current.holder.tag)
        if tag == "br":
            self.add_text(" ")
        if (
            tag in VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return

        parent = self.current
        check_attrs = attributes and tag not in ("html", "body")
        attr_values = _NAME_ATTRIBUTE_PATTERN.findall(attributes) if check_attrs else []
        words = [
            word.lower()
            for value in attr_values
            for word in _NAME_WORD_PATTERN.findall(value)
        ]
        markers = BOILERPLATE_WORDS.intersection(words) | BOILERPLATE_TAGS.intersection(
            [tag]
        )
        # A header inside an article contains its title, so it is not boilerplate.
        is_boilerplate = bool(markers - {"header"} if parent.in_article else markers)
        is_hidden = (
            parent.is_hidden
            or (is_boilerplate and not is_block)
            or bool(check_attrs and _HIDDEN_PATTERN.search(attributes))
        )
        in_article = parent.in_article or tag == "article"
        in_link = not is_block and (parent.in_link or tag == "a")
        self.current = Element(
            tag,
            parent,
            parent.holder,
            parent.path,
            in_article,
            in_link,
            is_hidden,
            is_boilerplate,
        )
        self.open_tags[tag] += 1
        if is_block:
            self.current.holder = self.current
            self.current.path = _hash(" ".join([tag, *words]), parent.path)
            self.current.holds_story = tag == "main" or (tag == "h1" and in_article)
            self.page.elements.append(self.current)
            self.page.tokens.append(self.current.start_token)

    def close(self, tag: str) -> None:
        while self.open_tags[tag]:
            element = self.current
            if element.holder is element:
                self._end_block()
                self.page.tokens.append(element.end_token)
            self.open_tags[element.tag] -= 1
            self.current = element.parent
            if element.tag == tag:
                return

    def finish(self) -> Page:
        """Close open elements, propagate boilerplate flags to descendants and return the page.

        Wrappers around the main content are not flagged as boilerplate based on their own tag or attributes.
        """
        while self.current.parent:
            self.close(self.current.tag)
        self._end_block()
        for element in reversed(self.page.elements[1:]):
            element.parent.holder.holds_story |= (
                element.holds_story and element.tag not in ("aside", "nav")
            )
        for element in self.page.elements[1:]:
            is_wrapper = element.holds_story and element.tag not in ("aside", "nav")
            element.is_furniture = element.parent.holder.is_furniture or (
                element.is_furniture and not is_wrapper
            )
        return self.page

    def _end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            token = _hash(text, self.current.path)
            self.page.tokens.append(token)
            self.page.blocks.append(
                Block(token, text, self.current.holder, max(0, len(text) - self.linked))
            )
        self.parts, self.linked = [], 0


def _hash(text: str, path: int) -> int:
    """Hash `text`, seeded with `path`, to a multiple of four that fits in a signed long."""
    return xxhash.xxh64_intdigest(text.encode(), path) >> 3 << 2
