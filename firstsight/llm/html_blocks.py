"""Parse a web page into text blocks, each with its chain of ancestor elements. Malformed markup is tolerated."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)> (.*?) (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
         )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier names such as "has-sidebar" describe an element's state, not its role.
STATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without)[-_]\S*", re.IGNORECASE
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
# Block-level tags, split into prose structure and page layout.
PROSE_TAGS = HEADINGS.union(
    TABLE_TAGS,
    "blockquote dd dl dt figcaption figure hgroup li ol p pre section ul".split(),
)
LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header main menu nav summary".split()
)
BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADINGS, "p"], HEADINGS),
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds the alphabetic tokens of its class, id, role and itemprop attributes.

    For an element that only structures prose, ``flows_in`` is the nearest ancestor that acts as a container.
    """

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    child_tags: set[str] = field(default_factory=set)
    block_count: int = 0
    flows_in: "Element | None" = None

    def __post_init__(self):
        if self.tag in PROSE_TAGS and self.tag != "td" and not self.names:
            self.flows_in = self.parent.flows_in or self.parent


@dataclass(slots=True)
class TextBlock:
    element: Element
    text: str
    link_length: int

    @property
    def is_link(self) -> bool:
        return 2 * self.link_length > len(self.text)


class ParsedPage:
    """A page's ``title``, text ``blocks`` in document order, and block-level ``elements`` in preorder."""

    def __init__(self, html: str):
        self.title = ""
        self.elements = [Element("", (), None)]
        self.blocks = []
        # Stack of open tags: (tag, block element owning the text, whether it is link text, whether to skip it).
        self._open = [("", self.elements[0], False, False)]
        self._open_counts = Counter()
        self._pieces = []
        self._link_length = 0
        position = 0
        for markup in MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            raw_tag, raw_text, closing_slash, tag, attributes = markup.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(unescape(raw_text).split())
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        _, _, in_link, skip_text = self._open[-1]
        if raw_text and not skip_text:
            self._pieces.append(text := unescape(raw_text))
            self._link_length += in_link and len(text.strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1][1]
            element.block_count += 1
            self.blocks.append(
                TextBlock(element, text, min(self._link_length, len(text)))
            )
        self._pieces, self._link_length = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in VOID_TAGS or tag in NON_CONTENT_TAGS and raw_attributes.endswith("/"):
            return
        while tag in BLOCK_TAGS and (
            (open_tag := self._open[-1][1].tag) == "p"
            or open_tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end(open_tag)
        _, element, in_link, skip_text = self._open[-1]
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if tag in BLOCK_TAGS:
            element.child_tags.add(tag)
            self.elements.append(
                element := Element(
                    tag, _extract_name_tokens(attributes) if attributes else (), element
                )
            )
        skip_text = (
            skip_text
            or tag in NON_CONTENT_TAGS
            or bool(attributes)
            and tag not in ("html", "body")
            and _is_hidden(attributes)
        )
        self._open.append(
            (tag, element, in_link or tag == "a" and "href" in attributes, skip_text)
        )
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag = self._open[-1][0]
            if closed_tag in BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_counts[closed_tag] -= 1


def _extract_name_tokens(attributes: dict[str, str]) -> tuple[str, ...]:
    raw_names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return tuple(
        token.lower()
        for token in NAME_PART_PATTERN.findall(STATE_NAME_PATTERN.sub("", raw_names))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style_match = HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style_match)
    )
