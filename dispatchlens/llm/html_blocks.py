"""Parse an HTML page into a flat list of text blocks and compute features for each block.

The parser is single-pass and tolerates malformed, truncated and deeply nested markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Tags grouped by their role in the page layout.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in an element's class, id or role that mark it as article content or boilerplate.
ARTICLE_NAMES = frozenset("article body content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer
    gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond responses search share sharing
    side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar
    widget""".split()
)

# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

MARKUP = re.compile(
    r"""<(?:(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)

# Region labels (FURNITURE is boilerplate). The nearest ancestor that signals a region decides.
FURNITURE = -1
UNMARKED = 0
NAMED_ARTICLE = 1
ARTICLE = 2

# Word count threshold for reclassifying apparent boilerplate as a content wrapper.
ARTICLE_WORDS = 30

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading_level",
    "region",
    "region_rank",
    "container_share",
    "next_container_share",
    "is_inside_fullest",
)


class Element(NamedTuple):
    """An open element and the context its text inherits. IDs are assigned in document order.

    ``container`` is the ID of the nearest element that groups blocks, and ``outer_container`` is
    that of its enclosing container. ``furniture`` is the ID of the nearest block-level element if
    that element is boilerplate, otherwise 0.
    """

    tag: str = ""
    block_tag: str = ""
    region: int = UNMARKED
    container: int = 0
    outer_container: int = 0
    furniture: int = 0
    is_unread: bool = False


class Block(NamedTuple):
    """The text between two block-level tags, and the element that it ends in."""

    text: str
    words: int
    linked_words: int
    element: Element


def extract_text_blocks(page: str) -> list[Block]:
    """Return the visible blocks of ``page`` in order, unescaped and with whitespace collapsed.

    Some sites wrap the whole page in a form, or in an element named after its sidebar. Apparent
    boilerplate that contains the title and most of the non-link text is treated as a plain wrapper.
    One pass finds all wrappers at any nesting depth, so a page is parsed at most twice.
    """
    blocks, parents = _parse_blocks(page, set())
    non_link_words = Counter()
    for block in blocks:
        non_link_words[block.element.furniture] += block.words - block.linked_words
    ids_with_title = {
        block.element.furniture for block in blocks if block.element.block_tag == "h1"
    }
    threshold = max(non_link_words.total() / 2, ARTICLE_WORDS)
    # Children follow their parents, so reverse order completes each total before propagating it.
    for node_id, parent_id in reversed(parents.items()):
        non_link_words[parent_id] += non_link_words[node_id]
        if node_id in ids_with_title:
            ids_with_title.add(parent_id)
    wrapper_ids = {
        node_id
        for node_id in ids_with_title - {0}
        if non_link_words[node_id] > threshold
    }
    return _parse_blocks(page, wrapper_ids)[0] if wrapper_ids else blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Build the feature matrix for a page, with one row of ``FEATURES`` per block.

    ``region_rank`` is 0 in the page's highest-ranked region and negative elsewhere.
    ``container_share`` is the non-link word count of a block's container relative to the largest
    such count. ``is_inside_fullest`` flags the range from the largest container's first block to
    its last.
    """
    if not blocks:
        return np.empty((0, len(FEATURES)))
    words, linked_words, heading_level, region, inner_ids, outer_ids = np.array(
        [
            (
                *counts,
                HEADING_LEVELS.get(e.block_tag, 0),
                e.region,
                e.container,
                e.outer_container,
            )
            for _, *counts, e in blocks
        ]
    ).T
    # A single-block container is just a paragraph wrapper, so use its enclosing container.
    container = np.where(np.bincount(inner_ids)[inner_ids] > 1, inner_ids, outer_ids)
    non_link_words = np.bincount(
        container, (words - linked_words) * (region != FURNITURE)
    )[container]
    share = non_link_words / max(non_link_words.max(), 1)
    seen_in_largest = np.cumsum(share == 1)
    in_largest = (share == 1) | (
        (0 < seen_in_largest) & (seen_in_largest < seen_in_largest[-1])
    )
    padded = np.zeros((3, len(blocks) + 2))
    padded[:, 1:-1] = words, linked_words / words, share
    text_features = [*padded[:2, 1:-1], *padded[:2, :-2], *padded[:2, 2:]]
    markup_features = [
        heading_level,
        region,
        region - region.max(),
        share,
        padded[2, 2:],
        in_largest,
    ]
    return np.array([*text_features, *markup_features]).T


def _parse_blocks(
    page: str, wrapper_ids: set[int]
) -> tuple[list[Block], dict[int, int]]:
    """Return the blocks and a map of each boilerplate element to its boilerplate parent, or 0."""
    blocks, parts, linked_words = [], [], 0
    stack = [Element()]
    open_tags = Counter()
    parents = {}

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            open_tags[closed_tag := stack.pop().tag] -= 1
            if closed_tag == tag:
                break

    for node_id, (text, tag, attributes) in enumerate(_tokenize_html(page), 1):
        if text and not stack[-1].is_unread:
            parts.append(_decode_entities(text))
            linked_words += len(parts[-1].split()) if open_tags["a"] else 0
        if (tag in BLOCK_TAGS or tag is None) and parts:
            if words := "".join(parts).split():
                counts = len(words), min(linked_words, len(words))
                blocks.append(Block(" ".join(words), *counts, stack[-1]))
            parts, linked_words = [], 0
        if attributes is None:
            close_element(tag)
        elif tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or not _is_self_closing(tag, attributes)
        ):
            for implied_tag in (
                ("p", *IMPLIED_END_TAGS.get(tag, ())) if tag in BLOCK_TAGS else ()
            ):
                if stack[-1].block_tag == implied_tag:
                    close_element(implied_tag)
            stack.append(
                _open_element(
                    stack[-1], tag, attributes, node_id, node_id in wrapper_ids
                )
            )
            open_tags[tag] += 1
            if stack[-1].furniture == node_id:
                parents[node_id] = stack[-2].furniture
    return blocks, parents


def _tokenize_html(page: str) -> Iterator[tuple[str, str | None, str | None]]:
    """Yield (text, next tag or None at end of input, attributes or None unless a start tag)."""
    pos = 0
    while markup := MARKUP.search(page, pos):
        is_end_tag, tag, attributes = markup.groups("")
        text = page[pos : markup.start()]
        tag = tag.lower()
        pos = markup.end()
        if tag in RAW_TEXT_ENDS and not is_end_tag:
            tag, pos = "", RAW_TEXT_ENDS[tag].search(page, pos).end()
        yield text, tag, None if is_end_tag or not tag else attributes
    yield page[pos:], None, None


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, and eight already exceed any code point.
    return html.unescape(LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _is_self_closing(tag: str, attributes: str) -> bool:
    return attributes.endswith("/") and tag != "a"


def _open_element(
    parent: Element, tag: str, attributes: str, node_id: int, is_wrapper: bool
) -> Element:
    keywords, is_hidden = (
        _parse_attributes(attributes)
        if attributes and tag != "a"
        else (frozenset(), False)
    )
    is_ignored = parent.is_unread or is_hidden or tag in IGNORED_TAGS
    if tag not in BLOCK_TAGS:
        return Element(tag, *parent[1:-1], is_ignored)
    region = _classify_region(parent.region, tag, keywords)
    if tag in ("html", "body") or (is_wrapper and region == FURNITURE):
        region = parent.region
    containers = (node_id,) * (tag in CONTAINER_TAGS) + (
        parent.container,
        parent.outer_container,
    )
    boilerplate_id = node_id if region == FURNITURE else 0
    return Element(tag, tag, region, *containers[:2], boilerplate_id, is_ignored)


def _classify_region(parent_region: int, tag: str, keywords: frozenset[str]) -> int:
    boilerplate_hints = (keywords | {tag}) & (BOILERPLATE_NAMES | BOILERPLATE_TAGS)
    if boilerplate_hints == {"header"} and (
        parent_region == ARTICLE or keywords & {"article", "entry", "post"}
    ):
        return parent_region
    if tag == "main" or keywords == {"main"}:
        return max(parent_region, NAMED_ARTICLE)
    if parent_region == FURNITURE or (
        boilerplate_hints and not keywords & {"has", "no", "with"}
    ):
        return FURNITURE
    if tag == "article":
        return ARTICLE
    return (
        max(parent_region, NAMED_ARTICLE) if keywords & ARTICLE_NAMES else parent_region
    )


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    values = {name.lower(): value for name, value in ATTRIBUTE.findall(attributes)}
    keyword_text = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    style = values.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in values or "display:none" in style or "visibility:hidden" in style
    )
    return (
        frozenset(map(str.lower, re.findall(r"[A-Z]?[a-z\d]+|[A-Z]+", keyword_text))),
        is_hidden,
    )
