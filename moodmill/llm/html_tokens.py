"""Tokenize HTML into a flat sequence of tags and text nodes, each labelled with its context."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric character references too long to be a valid code point or to parse safely with int().
OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{1000,};?")

# Element categories based on the HTML standard.
NON_RENDERED_ELEMENTS = set(
    "iframe math noscript object script style svg template textarea title".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCK = set(
    """address article aside blockquote body br caption dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
CLOSED_BY_SIBLING = set("dd dt li option td th tr".split())
TEXT_KINDS = {
    "a": "link",
    "h1": "title",
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), "heading"),
    **dict.fromkeys("blockquote p pre".split(), "prose"),
    **dict.fromkeys("dd dt li td th".split(), "item"),
}

# Elements and class, id or role keywords that indicate boilerplate around an article.
BOILERPLATE_ELEMENTS = set("aside button dialog footer header menu nav select".split())
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe widget""".split()
)
CONTENT_WORDS = set("article content entry main post story".split())
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
LAYOUT_WORDS = set("category has no tag with without".split())
# Zones that mark a page's main content, most specific first.
LANDMARKS = ("article", "main", "content")


class Token(NamedTuple):
    """A text node of a given ``kind``, or a tag (``text`` is None and ``kind`` is the tag name)."""

    zone: str
    kind: str
    text: str | None = None
    opens: bool = False


def _iter_tags(html: str) -> Iterator[tuple[str, bool, str | None, str]]:
    """Yield ``(preceding_text, is_end_tag, name, attributes)`` for each tag."""
    position = 0
    while match := MARKUP.search(html, position):
        closing_slash, name, attributes = match.groups()
        text = html[position : match.start()]
        position = match.end()
        name = name and name.lower()
        if name in NON_RENDERED_ELEMENTS:
            if not closing_slash and not attributes.endswith("/"):
                end_tag = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.end() if end_tag else len(html)
            name = None
        yield text, bool(closing_slash), name, attributes
    yield html[position:], False, None, ""


def _extract_attribute_hints(attributes: str) -> set[str]:
    """Return an element's class, id and role keywords, plus ``hidden`` if it is not displayed."""
    hints = set()
    for key, value in ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role"):
            for name in value.split():
                parts = {
                    part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
                }
                hints |= set() if parts & LAYOUT_WORDS else parts - {"hidden"}
        elif (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "")
        ):
            hints.add("hidden")
    return hints


def _classify_zone(parent_zone: str, name: str, attributes: str) -> str:
    """Classify an element's zone from its tag name, attributes and ``parent_zone``."""
    hints = (
        _extract_attribute_hints(attributes)
        if attributes and name not in ("html", "body")
        else set()
    )
    boilerplate_hints = (
        (hints & BOILERPLATE_WORDS)
        | ({name} & BOILERPLATE_ELEMENTS)
        | (hints & {"hidden"})
    )
    if name == "main":
        return "main"
    # A header inside an article contains its title, so it is not boilerplate.
    if parent_zone in ("article", "main"):
        boilerplate_hints.discard("header")
    if parent_zone == "furniture" or boilerplate_hints:
        return "furniture"
    if name in ("article", "form"):
        return name
    return (
        "content"
        if parent_zone in ("plain", "form") and hints & CONTENT_WORDS
        else parent_zone
    )


class _OpenElementStack:
    """Stack of open elements that tolerates missing and unmatched end tags."""

    def __init__(self):
        self._stack = [("", "plain", "bare")]
        self._counts = Counter()

    @property
    def innermost(self) -> tuple[str, str, str]:
        """The tag name, zone and text kind of the innermost open element."""
        return self._stack[-1]

    def close(self, name: str) -> str:
        """Close the nearest ``name`` element and its descendants, and return its zone."""
        closed_name, zone = None, self.innermost[1]
        while self._counts[name] and closed_name != name:
            closed_name, zone, _ = self._stack.pop()
            self._counts[closed_name] -= 1
        return zone

    def open(self, name: str, attributes: str) -> str:
        """Open an element and return its zone."""
        if name in BLOCK and name != "br":
            self.close("p")
        if name in CLOSED_BY_SIBLING and self.innermost[0] == name:
            self.close(name)
        _, parent_zone, kind = self.innermost
        zone = _classify_zone(parent_zone, name, attributes)
        if name not in VOID and not attributes.endswith((" /", '"/', "'/")):
            self._stack.append(
                (name, zone, kind if kind == "link" else TEXT_KINDS.get(name, kind))
            )
            self._counts[name] += 1
        return zone


def tokenize_html(html: str) -> list[Token]:
    """The tags and decoded text of a page, without comments, scripts and other unshown parts."""
    tokens, stack = [], _OpenElementStack()
    for text, is_end_tag, name, attributes in _iter_tags(
        OVERLONG_CHAR_REFERENCE.sub("�", html)
    ):
        if text:
            tokens.append(Token(*stack.innermost[1:], unescape(text)))
        if name:
            zone = stack.close(name) if is_end_tag else stack.open(name, attributes)
            tokens.append(Token(zone, name, None, not is_end_tag and name not in VOID))
    return tokens
