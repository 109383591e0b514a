"""Extract the main article text from a web page using tag-path ratios.

An article's blocks share a tag path from the root, with high text and punctuation density per node. These ratios are
combined into one score per path, smoothed over the path tree, and compared with a threshold. See Wu et al.,
"Web news extraction via path ratios", 2013. Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame

from firstsight.llm.batches import Columns, with_computed_columns
from firstsight.llm.html_blocks import (
    HEADINGS,
    PROSE_TAGS,
    TextBlock,
    Element,
    ParsedPage,
)

PUNCTUATION_PATTERN = re.compile(r"[.,;:!?…。，、；：！？،؟।]")

# Tags and class, id or role tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Tags and roles that mark the article, and the score multipliers for text inside them and text under the headline.
ARTICLE_MARKERS = frozenset(("article", "main"))
ARTICLE_WEIGHT, HEADLINE_WEIGHT = 4, 6
# Tokens that identify a header as part of the article, as in "entry-header".
ARTICLE_NAMES = frozenset("article content entry post story".split())
# Score multiplier for a path with repeated containers that each include a link, such as comments and teasers.
RECORD_WEIGHT = 0.2
# An element with the headline and at most this many other blocks (e.g. date and lead) may be just the article header.
HEAD_BLOCKS = 2
# Fraction of a container's score inherited by a named nested container, unless the latter contains one of these tags.
BOX_SHARE = 0.35
EMBEDDED_CONTENT_TAGS = frozenset(("blockquote", "figure", "pre", "table"))


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``text``: the ``html`` blocks whose path scores at least ``threshold`` times the best score, one per line.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only pages yield an
    empty string, and tied paths are all kept. An existing ``text`` column is replaced. The result depends only on
    each row's ``html``, so duplicate rows are preserved and nulls in other columns pass through.
    """

    def extract_batch(htmls: pa.Array) -> Columns:
        return [
            [extract_page_text(html or "", threshold) for html in htmls.to_pylist()]
        ]

    return with_computed_columns(pages, "html", extract_batch, "text string")


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    page = ParsedPage(html)
    boilerplate = _find_boilerplate(
        page, _compute_text_lengths(page.elements, page.blocks)
    )
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    if not blocks:
        return ""
    headline = _find_headline(page.title, blocks)
    article_root = (
        _find_article_root(headline, page.elements, blocks) if headline else None
    )
    article_subtree = _select_subtrees(
        page.elements, lambda element: element is article_root
    )
    marker_subtrees = _select_subtrees(
        page.elements,
        lambda element: not ARTICLE_MARKERS.isdisjoint((element.tag, *element.names)),
    )
    link_containers = {
        _find_container(block.element) for block in blocks if block.is_link
    }

    def get_weight(block: TextBlock) -> int:
        return ARTICLE_WEIGHT ** (
            block.element in marker_subtrees
        ) * HEADLINE_WEIGHT ** (block.element in article_subtree)

    path_ids = _assign_tag_path_ids(page.elements, article_root)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[path_ids[block.element]].append(block)
    base_scores = {
        path: _score_tag_path(group, link_containers) * max(map(get_weight, group))
        for path, group in blocks_by_path.items()
    }
    best_path = max(base_scores, key=base_scores.get)
    boosts = _smooth_path_scores(page.elements, path_ids, blocks_by_path, base_scores)
    first = blocks_by_path[best_path][0]
    last = blocks_by_path[best_path][-1]
    content_subtree = _find_content_subtree(
        [headline, first, last]
        if first.element in article_subtree and article_root.parent
        else [first, last]
    )
    boosts |= {
        path: base_scores[best_path] - base_scores[path]
        for path, group in blocks_by_path.items()
        if _is_prose_in_subtree(group[0].element, content_subtree)
    }
    scores = {
        path: base_scores[path] + boosts[path] * _non_link_ratio(group)
        for path, group in blocks_by_path.items()
    }
    selected = {
        block.element
        for block in blocks
        if 0 < threshold * base_scores[best_path] <= scores[path_ids[block.element]]
    }
    if selected & article_subtree:
        selected.add(headline.element)
    return "\n".join(block.text for block in blocks if block.element in selected)


def _compute_text_lengths(elements: list[Element], blocks: list[TextBlock]) -> Counter:
    """Return the non-link text length of each element, including its descendants."""
    lengths = Counter()
    for block in blocks:
        lengths[block.element] += len(block.text) - block.link_length
    for element in reversed(elements[1:]):
        lengths[element.parent] += lengths[element]
    return lengths


def _find_boilerplate(page: ParsedPage, lengths: Counter) -> set[Element]:
    """Return boilerplate elements and their descendants.

    Wrappers such as "sidebar-layout" are exempt if they contain <main>, or a headline and most of the page's text.
    Article headers are also exempt.
    """
    contains_main, contains_headline = set(), set()
    for element in reversed(page.elements):
        if element.tag == "main" or element in contains_main:
            contains_main.update((element, element.parent))
        if element.tag == "h1" or element in contains_headline:
            contains_headline.add(element.parent)
    article_elements = _select_subtrees(
        page.elements, lambda element: element.tag == "article"
    )

    def is_boilerplate(element: Element) -> bool:
        markers = BOILERPLATE_NAMES.intersection(
            element.names
        ) | BOILERPLATE_TAGS.intersection([element.tag])
        in_article = element in article_elements or not ARTICLE_NAMES.isdisjoint(
            element.names
        )
        if (
            not markers
            or markers == {"header"}
            and in_article
            or element in contains_main
        ):
            return False
        is_page_wrapper = (
            element.tag in ("div", "form", "section")
            and 2 * lengths[element] > lengths[page.elements[0]]
        )
        return not (
            element in contains_headline
            and (is_page_wrapper or element.tag == "article")
        )

    return _select_subtrees(page.elements, is_boilerplate)


def _find_headline(title: str, blocks: list[TextBlock]) -> TextBlock | None:
    """Return the heading matching much of the page title, or the longest <h1>. Links rank last, as they may be logos."""

    def matches_title(block: TextBlock) -> bool:
        return 3 * len(block.text) > len(title) and block.text in title

    headings = (block for block in blocks if block.element.tag in HEADINGS)
    candidates = (
        block for block in headings if block.element.tag == "h1" or matches_title(block)
    )
    return max(
        candidates,
        key=lambda block: (not block.is_link, len(block.text) << matches_title(block)),
        default=None,
    )


def _find_article_root(
    headline: TextBlock, elements: list[Element], blocks: list[TextBlock]
) -> Element:
    """Return the ancestor of the headline that contains the article body."""
    root, lengths = headline.element, _compute_text_lengths(elements, blocks)
    while (
        root.parent
        and root.tag not in ARTICLE_MARKERS
        and lengths[root] <= 2 * len(headline.text)
    ):
        root = root.parent
    if root.parent is None or root.tag in ARTICLE_MARKERS:
        return root
    subtree = _select_subtrees(elements, lambda element: element is root)
    block_indices = [
        index for index, block in enumerate(blocks) if block.element in subtree
    ]
    next_blocks = [
        block for block in blocks[block_indices[-1] + 1 :] if not block.is_link
    ][:2]
    containers = [_find_container(block.element) for block in next_blocks]
    body_follows = (
        len(containers) == 2
        and containers[0] is containers[1]
        and root.parent in _iter_self_and_ancestors(containers[0])
    )
    return (
        root.parent if body_follows and len(block_indices) <= 1 + HEAD_BLOCKS else root
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element and then its ancestors, nearest first."""
    while element:
        yield element
        element = element.parent


def _find_content_subtree(blocks: list[TextBlock]) -> set[Element]:
    """Return the elements on the paths from the blocks' containers to their lowest common ancestor, inclusive."""
    ancestor_chains = [
        list(_iter_self_and_ancestors(_find_container(block.element)))
        for block in blocks
    ]
    common_ancestors = set.intersection(*map(set, ancestor_chains))
    return set().union(*ancestor_chains) - common_ancestors | {
        ancestor_chains[0][-len(common_ancestors)]
    }


def _is_prose_in_subtree(element: Element, subtree: set[Element]) -> bool:
    """Return whether an element is prose whose container is in the subtree, such as a lead paragraph before the body."""
    return element.tag in PROSE_TAGS and _find_container(element) in subtree


def _assign_tag_path_ids(
    elements: list[Element], article_root: Element | None
) -> dict[Element, int]:
    """Map each element to an integer id for its tag path from the root.

    Containers are distinguished by their name tokens, or by child tags if unnamed. The article root gets a unique id.
    """
    ids_by_key, path_ids = {}, {None: -1}
    for element in elements:
        is_container = element.tag not in PROSE_TAGS or element.tag in ("section", "td")
        signature = (
            (element.names or frozenset(element.child_tags)) if is_container else ()
        )
        path_ids[element] = ids_by_key.setdefault(
            (path_ids[element.parent], element.tag, signature, element is article_root),
            len(ids_by_key),
        )
    return path_ids


def _select_subtrees(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match the predicate, along with their descendants."""
    selected = set()
    for element in elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _find_container(element: Element) -> Element:
    """Return the container element that groups a block with its surrounding text."""
    if element.parent and not element.child_tags and element.block_count == 1:
        element = element.parent
    return element.flows_in or element


def _non_link_ratio(blocks: list[TextBlock]) -> float:
    return 1 - sum(block.link_length for block in blocks) / sum(
        len(block.text) for block in blocks
    )


def _score_tag_path(blocks: list[TextBlock], link_containers: set[Element]) -> float:
    """Return the geometric mean of text and punctuation density per node and per container, discounted by link density.

    An article has many paragraphs in one container, whereas each comment or teaser has its own container.
    """
    text_length = sum(len(block.text) - block.link_length for block in blocks)
    punct_count = 1 + sum(
        len(PUNCTUATION_PATTERN.findall(block.text)) for block in blocks
    )
    containers = {_find_container(block.element) for block in blocks}
    ratios = (
        text_length / len(blocks),
        punct_count / len(blocks),
        text_length / len(containers),
        punct_count / len(containers),
    )
    is_record_list = len(containers) > 1 and containers <= link_containers
    return (
        prod(ratios) ** (1 / len(ratios))
        * _non_link_ratio(blocks)
        * RECORD_WEIGHT**is_record_list
    )


def _smooth_path_scores(
    elements: list[Element],
    path_ids: dict,
    blocks_by_path: dict,
    base_scores: dict[int, float],
) -> dict[int, float]:
    """Return each path's score boost from propagating scores up to containers and then down to their descendants.

    This retains headings, list items and short paragraphs along with the text they belong to.
    """
    container_scores = defaultdict(float)
    for path, blocks in blocks_by_path.items():
        container_path = path_ids[_find_container(blocks[0].element)]
        container_scores[container_path] = max(
            container_scores[container_path], base_scores[path]
        )
    for element in reversed(elements[1:]):
        if element.parent.tag == "article":
            container_scores[path_ids[element.parent]] = max(
                container_scores[path_ids[element.parent]],
                container_scores[path_ids[element]],
            )
    inherited_scores = {-1: 0.0}
    for element in elements:
        is_container = (
            element.tag not in PROSE_TAGS or element.names and element.child_tags
        )
        decay = (
            BOX_SHARE
            if is_container
            and EMBEDDED_CONTENT_TAGS.isdisjoint((element.tag, *element.child_tags))
            else 1
        )
        inherited_scores[path_ids[element]] = max(
            container_scores[path_ids[element]],
            decay * inherited_scores[path_ids[element.parent]],
        )
    return {
        path: max(inherited_scores[path] - base_scores[path], 0)
        for path in blocks_by_path
    }
