"""Parse an HTML page into a tree of block elements, tolerating malformed markup as a browser would.

Inline markup is discarded, and consecutive plain paragraphs and headings are merged into one text leaf. Pages with
the same layout therefore produce the same tree, regardless of article length.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT = "#text"
MAX_DEPTH = 100  # deeper elements are flattened into their ancestor, unless they mark boilerplate or content

# HTML tags grouped by role.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address figcaption caption summary".split()
)
LAYOUT_TAGS = frozenset(
    "html body main article section div center table thead tbody tfoot tr td th".split()
)
CONTENT_TAGS = frozenset("main article".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | LAYOUT_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("ul ol dl figure details fieldset hgroup".split())
)
_RAW_TEXT_TAGS = frozenset("script style title textarea noscript iframe".split())
_SKIPPED_TAGS = frozenset(
    "template svg object canvas audio video select button label".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = re.compile(
    r"""(?<![a-z])(?:ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?
    |dialog|foot|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo
    |related|replies|search|share|sharing|side|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget)(?![a-z])""",
    re.VERBOSE,
)
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Node:
    """A block element, or a text leaf holding ``lines``. ``furniture`` flags boilerplate."""

    tag: str
    name: str = ""  # CSS classes and id, with digits removed
    furniture: bool = False
    children: list[Node] = field(default_factory=list)
    lines: list[str] = field(default_factory=list)
    headlines: list[str] = field(default_factory=list)
    link_size: int = 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += node.children[::-1]


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's name, whether its name or role marks it as boilerplate, and whether it is hidden."""
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    names = re.sub(
        r"(?<=[a-z])(?=[A-Z])", "-", f"{values.get('class', '')} {values.get('id', '')}"
    ).lower()
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    keyword_match = _BOILERPLATE_KEYWORDS.search(f"{names} {values.get('role', '')}")
    return (
        " ".join(sorted(re.sub(r"[0-9]", "", names).split())),
        bool(keyword_match),
        is_hidden,
    )


class _TreeBuilder:
    def __init__(self):
        self.root = Node("html")
        self._open = [
            ("", self.root)
        ]  # stack of (open block tag, node that receives its content)
        self._open_tags = Counter()
        self._muted, self._muted_depth = "", 0
        self._pieces = []
        self._link_size = 0
        self._in_link = False

    def text(self, raw: str) -> None:
        if not self._muted:
            self._pieces.append(
                html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
            )
            if self._in_link:
                self._link_size += len(self._pieces[-1].strip())

    def end_line(self) -> None:
        line = " ".join("".join(self._pieces).split())
        if line:
            siblings = self._open[-1][1].children
            if not siblings or siblings[-1].tag != TEXT:
                siblings.append(Node(TEXT))
            siblings[-1].lines.append(line)
            siblings[-1].link_size += min(self._link_size, len(line))
            if self._open_tags["h1"]:
                siblings[-1].headlines.append(line)
        self._pieces, self._link_size = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if self._muted:
            self._muted_depth += tag == self._muted
        elif tag in ("br", "hr"):
            self.end_line()
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            is_plain = not attributes or (
                tag == "a" and attributes.count("=") == 1 and "href" in attributes
            )
            name, is_boilerplate, is_hidden = (
                ("", False, False) if is_plain else _parse_attributes(attributes)
            )
            if tag in _BLOCK_TAGS:
                self._start_block(
                    tag, name, is_boilerplate or is_hidden or tag in _BOILERPLATE_TAGS
                )
            elif (
                is_boilerplate or is_hidden or tag in _SKIPPED_TAGS
            ) and not attributes.endswith("/"):
                self._muted, self._muted_depth = tag, 1
            elif tag == "a":
                self._in_link = "href" in attributes.lower()

    def _start_block(self, tag: str, name: str, is_boilerplate: bool) -> None:
        self.end_line()
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        node = parent = self._open[-1][1]
        if (
            is_boilerplate
            or tag in CONTENT_TAGS
            or ((name or tag not in PROSE_TAGS) and len(self._open) < MAX_DEPTH)
        ):
            node = Node(tag, name, is_boilerplate and tag != "main")
            last = parent.children[-1] if parent.children else None
            if (
                tag in PROSE_TAGS
                and last
                and (last.tag, last.name, last.furniture) == (tag, name, is_boilerplate)
            ):
                node = last
            else:
                parent.children.append(node)
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if self._muted:
            self._muted_depth -= tag == self._muted
            # An unclosed inline element is implicitly closed by its enclosing block.
            if self._muted_depth and (
                self._muted in _SKIPPED_TAGS or tag != self._open[-1][0]
            ):
                return
            self._muted = ""
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self.end_line()
            while self._close() != tag:
                pass

    def _close(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag


def parse_page(source: str) -> Node:
    """Parse HTML into a tree, decoding character references and collapsing whitespace."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(source, position):
        if markup.start() > position:
            builder.text(source[position : markup.start()])
        position, (closing, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
        elif tag:
            builder.start(tag, attributes)
    builder.text(source[position:])
    builder.end_line()
    return builder.root
