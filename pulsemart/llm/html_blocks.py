"""Parse an HTML page into text blocks annotated with markup metadata.

Malformed HTML is common, so the parser never fails on it: unmatched end tags are ignored, and
unclosed elements are closed where a browser would close them or at the end of the page.
"""

import re
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that do not start or end a text block.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark
    nobr picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
# Elements with no content and no end tag.
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript noframes iframe".split()
}
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags, ARIA roles, and keywords in class names and IDs that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search toolbar""".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply respond
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" describe an element's siblings or children, not the element itself.
_QUALIFIER_PATTERN = re.compile(r"\b(?:has|with|no|without)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with a ``role`` inferred from its own tag and attributes.

    The role is ``article``, ``main``, ``header``, ``furniture`` (boilerplate), ``suspect``
    (boilerplate unless it wraps the article) or empty. ``path`` is a hash of the DOM path, shared
    by elements at the same position in a site's template.
    """

    tag: str
    parent: "Element | None" = field(repr=False)
    role: str = ""
    named: bool = False
    path: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with whitespace collapsed."""

    text: str
    element: Element
    link_share: float


def parse_page(html: str, paths: dict[tuple, int]) -> tuple[list[Element], list[Block]]:
    """Parse a page into elements (parents first) and blocks. ``paths`` caches DOM path hashes."""
    parser, position = _PageParser(paths), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            parser.text(" ")
        elif closing:
            parser.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
    parser.text(html[position:])
    parser.end_block()
    return parser.elements, parser.blocks


def digest(values: tuple) -> int:
    """Return a 64-bit hash of numbers and strings that is stable across processes."""
    return int.from_bytes(blake2b(repr(values).encode(), digest_size=8).digest())


class _PageParser:
    def __init__(self, paths: dict[tuple, int]) -> None:
        self.elements = [Element("", None)]
        self.blocks = []
        self._paths, self._current, self._open = paths, self.elements[0], {}
        self._pieces = []
        self._linked = 0
        self._in_link = False

    def text(self, raw_text: str) -> None:
        self._pieces.append(unescape(raw_text))
        if self._in_link:
            self._linked += len(self._pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = True
        role, classes = _parse_role_and_classes(tag, attributes)
        if tag in _INLINE_TAGS and (not role or tag in _VOID_TAGS):
            return
        self.end_block()
        if self._current.tag == "p" and tag not in _INLINE_TAGS:
            self._close()
        while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        path_key = (self._current.path, tag, classes)
        path = self._paths.get(path_key) or self._paths.setdefault(
            path_key, digest(path_key)
        )
        self._current = Element(tag, self._current, role, bool(classes), path)
        self._open[tag] = self._open.get(tag, 0) + 1
        self.elements.append(self._current)

    def end(self, tag: str) -> None:
        if self._open.get(tag):
            self.end_block()
            while self._close() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self.end_block()
        if tag == "a" or tag not in _INLINE_TAGS:
            self._in_link = False

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._current, self._linked / len(text)))
            self._pieces, self._linked = [], 0

    def _close(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag


def _parse_role_and_classes(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's inferred role and its class names."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in ("html", "head", "body"):
        return "", ""
    classes = attrs.get("class", "")
    aria_role = attrs.get("role", "").lower()
    filtered_names = _QUALIFIER_PATTERN.sub("", f"{classes} {attrs.get('id', '')}")
    keywords = {part.lower() for part in _NAME_PART_PATTERN.findall(filtered_names)}
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if is_hidden or ("style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"])):
        return "furniture", classes
    if tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES:
        return "furniture", classes
    if tag == "main" or aria_role == "main":
        return "main", classes
    if tag == "form" or (keywords & _BOILERPLATE_NAMES and tag not in HEADING_TAGS):
        return "suspect", classes
    if tag == "article" or aria_role == "article":
        return "article", classes
    return (
        "header" if tag == "header" or (tag == "div" and "header" in keywords) else ""
    ), classes
