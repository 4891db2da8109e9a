"""Convert HTML to lines of plain text in linear time, tolerating malformed markup.

Each block of text becomes one line, since served pages often have no line breaks of their own.
Each container boundary adds a blank line, or two if the container holds blocks and not just text.
"""

import html
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import regex

# HTML tags grouped by their role in a page.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote figcaption caption".split())
_ITEM_TAGS = frozenset(
    "ul ol li dl dt dd tr td th thead tbody tfoot hr address details summary figure".split()
)
_LAYOUT_TAGS = frozenset(
    "html body main article section div table center hgroup".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form fieldset menu dialog".split()
)
_NON_TEXT_TAGS = frozenset(
    "template svg canvas object video audio button select label".split()
)
_CONTAINER_TAGS = _LAYOUT_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS = _PROSE_TAGS | _ITEM_TAGS | _CONTAINER_TAGS
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
} | {cell: {"td", "th"} for cell in ("td", "th")}
# Words in a class, id or role that indicate boilerplate, and qualifiers that cancel such a match.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer
    gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_CLASS_QUALIFIERS = frozenset("has no with without category tag".split())

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = regex.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
    rf"|(?P<raw>{_RAW_TEXT_TAGS})(?![\w-]){_TAG_REST}(?:(?<=/)>|.*?(?:</(?P=raw)(?![\w-])[^>]*+>?|\Z))"
    rf"|(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_TAG_REST})>?)",
    regex.ASCII | regex.DOTALL | regex.IGNORECASE,
)
_ATTRIBUTE = regex.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?|"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CLASS_NAME_WORD = regex.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = regex.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", regex.IGNORECASE
)
_NUMERIC_CHAR_REF = regex.compile(r"&#0*(\d{1,8})\d*", regex.ASCII)


class Line(NamedTuple):
    """A block of text with its link length and content priority.

    ``linked`` is the number of characters in navigation-style links. ``standing`` is the priority:
    2 inside an article element, 1 inside a main element and otherwise 0.
    """

    text: str
    linked: int
    standing: int


class _Element(NamedTuple):
    name: str
    stripped: bool = False
    standing: int = 0
    in_prose: bool = False


def extract_lines(page: str) -> list[Line]:
    """Return the page's lines in order, with HTML entities decoded and whitespace collapsed."""
    parser, position = _HtmlTextParser(), 0
    for tag in _MARKUP.finditer(page):
        start, end = tag.span()
        if start > position:
            parser.add_text(page[position:start])
        position, (_, slash, name, attributes) = end, tag.groups()
        if slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_line()
    return parser.lines


class _HtmlTextParser:
    """Tracks the stack of open elements and collects the visible text."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._stack = [_Element("")]
        self._depths = Counter()
        self._parts: list[str] = []
        self._linked, self._after_break = 0, False

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.stripped:
            return
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        self._parts.append(text)
        self._after_break &= text.isspace()
        if self._depths["a"] and not element.in_prose:
            self._linked += len(text)

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self._break_line()
        elif name in _BLOCK_TAGS:
            self.close("p")
            while self._stack[-1].name in _IMPLIED_END_TAGS.get(name, ()):
                self.close(self._stack[-1].name)
            self.end_line()
            if name in _CONTAINER_TAGS or self.lines and not self.lines[-1].text:
                self._add_blanks(1)
        elif name == "a":
            self.close("a")
        if (
            name in _VOID_TAGS
            or name not in _BLOCK_TAGS
            and name != "a"
            and attributes.endswith("/")
        ):
            return
        parent = self._stack[-1]
        stripped, priority = _classify_element(name, attributes, parent.standing > 0)
        # Some pages wrap everything, including the main element, in a form or a sidebar layout.
        stripped |= parent.stripped and priority != 1
        in_prose = name in _PROSE_TAGS or parent.in_prose and name not in _BLOCK_TAGS
        self._stack.append(
            _Element(name, stripped, max(priority, parent.standing), in_prose)
        )
        self._depths[name] += 1

    def close(self, name: str) -> None:
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            if (closing_tag := self._stack[-1].name) in _BLOCK_TAGS:
                had_text = self.end_line()
                if closing_tag in _CONTAINER_TAGS:
                    self._add_blanks(1 if had_text else 2)
            self._depths[self._stack.pop().name] -= 1

    def end_line(self) -> bool:
        """Flush the buffered text as a line and return whether there was any."""
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._linked, self._stack[-1].standing))
        self._parts, self._linked = [], 0
        return bool(text)

    def _add_blanks(self, count: int) -> None:
        self.lines += [Line("", 0, 0)] * count

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as the end of the block."""
        if self._after_break:
            self.end_line()
        self.add_text(" ")
        self._after_break = True


@lru_cache(maxsize=4096)
def _tokenize_class_names(names: str) -> frozenset[str]:
    """Split class names like ``cookie-notice`` into words, skipping ones like ``has-sidebar``."""
    word_sets = [
        {word.lower() for word in _CLASS_NAME_WORD.findall(name)}
        for name in names.split()
    ]
    return frozenset().union(
        *(words for words in word_sets if not words & _CLASS_QUALIFIERS)
    )


def _classify_element(name: str, attributes: str, in_content: bool) -> tuple[bool, int]:
    """Return whether to strip the element and its descendants, and its content priority."""
    if name in ("html", "body"):
        return False, 0
    markers = {name} & _BOILERPLATE_TAGS
    hidden = name in _NON_TEXT_TAGS
    role = ""
    is_article = name == "article"
    if attributes:
        attrs = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
        role = attrs.get("role", "")
        is_article |= attrs.get("itemprop") == "articleBody"
        hidden |= "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        if name in _BLOCK_TAGS and name != "main":
            # Ignore the id of a heading or paragraph: it is an anchor, often derived from the text.
            element_id = "" if name in _PROSE_TAGS else attrs.get("id", "")
            markers |= (
                _tokenize_class_names(f"{attrs.get('class', '')} {element_id} {role}")
                & _BOILERPLATE_WORDS
            )
    if in_content:
        markers.discard("header")
    return hidden or bool(markers), 2 if is_article else int("main" in (name, role))
