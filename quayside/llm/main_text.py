"""Extract the main text of web pages using a minimum cut over their text blocks.

A logistic classifier scores each block with its log-odds of being content, and the page's markup
adjusts that score. The scores become the source and sink capacities. Adjacent blocks and sibling
blocks are connected by edges that penalise differing labels. Maximum flow then gives the
minimum-cost labelling (Greig, Porteous and Seheult, 1989): a short line or isolated link inside an
article is kept, while a sentence surrounded by menus is dropped.

The classifier uses only shallow block features. It is trained on weak labels derived from markup,
so it needs no manual annotation and generalises to pages without semantic markup.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Hashable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import elementwise_udf
from quayside.llm.corpus import sample_labelled_documents, utf8
from quayside.llm.html_blocks import HEADINGS, Block, Element, Page, parse_page
from quayside.llm.logistic import fit_logistic
from quayside.llm.mincut import min_cut_source_side

# Tags and class, id and role keywords that identify boilerplate or content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer "
    "gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored "
    "subscribe teaser toolbar topbar widget".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
PROSE_TAGS = frozenset(("blockquote", "p", "pre"))
NOTICE_PATTERN = re.compile(
    r"©|\b(?:cookies|newsletter|privacy policy|sponsored|advertisement)\b",
    re.IGNORECASE,
)
MAX_NOTICE_CHARS = 300
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|responses|related(?: \w+)?|leave a (?:comment|reply))[\W\d]*",
    re.IGNORECASE,
)
MIN_TITLE_CHARS = 12

# Initial classifier weights, also used as the fallback for a corpus without semantic markup.
PRIOR_WEIGHTS = {
    "bias": -3.6,
    "log_words": 0.5,
    "link_share": -6.0,
    "ends_sentence": 0.7,
    "is_prose": 0.8,
    "is_heading": 1.0,
    "in_main_flow": 3.1,
    "reads_as_notice": -2.0,
}
PRIOR_STRENGTH = 0.02
MAX_TRAINING_PAGES = 2_000

# Log-odds adjustments for blocks in boilerplate, in the content region (identified by markup or a headline),
# outside that region, and for the headline itself.
IN_FURNITURE = -20.0
IN_CONTENT = 3.0
BESIDE_CONTENT = -3.0
AS_HEADLINE = 6.0
# Penalties, in log-odds, for assigning different labels to adjacent blocks and to consecutive siblings.
ADJACENCY_COST, SIBLING_COST = 0.4, 1.2
CAPACITY_PER_UNIT = 100
# When selecting the main text flow, the score of a flow under a headline is multiplied by this factor for each of
# its first two paragraphs.
HEADLINE_WEIGHT = 8


def _is_content_element(element: Element) -> bool:
    return element.tag in CONTENT_NAMES or not CONTENT_NAMES.isdisjoint(element.names)


def _with_descendants(elements: list[Element], selected: set[Element]) -> set[Element]:
    result = set(selected)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _with_ancestors(elements: list[Element], selected: set[Element]) -> set[Element]:
    result = set(selected)
    for element in reversed(elements):
        if element in result and element.parent:
            result.add(element.parent)
    return result


def _find_boilerplate_elements(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Find elements in menus, sidebars, etc., excluding layout wrappers such as ``<div class="has-sidebar">``."""
    candidates = {
        el
        for el in elements
        if el.tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(el.names)
    }
    content_elements = _with_descendants(
        elements, set(filter(_is_content_element, elements)) - candidates
    )
    headlines = {el for el in elements if el.tag == "h1"}
    main_ancestors = _with_ancestors(
        elements,
        {el for el in elements if el.tag == "main"} | headlines & content_elements,
    )
    headline_ancestors = _with_ancestors(
        elements,
        headlines or {el for el in elements if el.tag == "article"} - candidates,
    )
    for parent, first_block in {
        block.element.parent: block for block in reversed(blocks)
    }.items():
        if (
            first_block.element.tag in HEADINGS
            and BOILERPLATE_HEADING_PATTERN.fullmatch(first_block.text)
        ):
            if parent.tag in ("div", "section") and parent not in headline_ancestors:
                candidates.add(parent)

    non_link_chars: Counter[Element | None] = Counter()
    for block in blocks:
        non_link_chars[block.holder] += len(block.text) * (1 - block.link_share)
    for element in reversed(elements):
        non_link_chars[element.parent] += non_link_chars[element]

    def is_layout_wrapper(element: Element) -> bool:
        may_be_wrapper = (
            element in headline_ancestors
            or element.tag == "form"
            and not headlines
            and not content_elements
        )
        return (
            element in main_ancestors
            or may_be_wrapper
            and non_link_chars[element] > non_link_chars[None] / 2
        )

    return _with_descendants(
        elements, {element for element in candidates if not is_layout_wrapper(element)}
    )


def _get_container(block: Block) -> Element:
    element = block.element
    return (
        element
        if _is_content_element(element) or element.tag == "td"
        else element.parent or element
    )


def _get_flow_key(container: Element) -> Hashable:
    """Return a key that groups styled or ``section`` siblings with the same tag and class into one text flow."""
    is_styled = container.style_class or container.tag == "section"
    return (
        (container.parent, container.tag, container.style_class)
        if is_styled
        else container
    )


def _ends_sentence(block: Block) -> bool:
    return block.text[-1] in ".!?。"


def _find_headlines(title: str, blocks: list[Block]) -> dict[Hashable, Block]:
    """Return headlines (``h1`` or title-matching blocks), keyed by the flow of the first paragraph at or after each."""
    headlines_by_flow, headline = {}, None
    for block in blocks:
        prefix_len = min(len(title), len(block.text))
        if (
            block.element.tag == "h1"
            or prefix_len >= MIN_TITLE_CHARS
            and title[:prefix_len] == block.text[:prefix_len]
        ):
            headline = block if block.element.tag in HEADINGS else headline or block
        if (
            headline
            and block.element.tag not in HEADINGS
            and _ends_sentence(block)
            and block.link_share < 0.5
        ):
            headlines_by_flow.setdefault(_get_flow_key(_get_container(block)), headline)
            headline = None
    return headlines_by_flow


def _find_main_flow(
    blocks: list[Block], headline_flows: Container[Hashable]
) -> Hashable:
    """Return the flow with the most non-link text, upweighting flows under a headline."""
    non_link_chars = Counter()
    paragraph_counts = Counter()
    for block in blocks:
        flow = _get_flow_key(_get_container(block))
        non_link_chars[flow] += len(block.text) * (1 - block.link_share)
        paragraph_counts[flow] += flow in headline_flows and _ends_sentence(block)
    return max(
        non_link_chars,
        key=lambda flow: non_link_chars[flow]
        * HEADLINE_WEIGHT ** min(paragraph_counts[flow], 2),
        default=None,
    )


def _extract_block_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's features, in ``PRIOR_WEIGHTS`` order, and its markup score."""
    title, elements, blocks = page
    boilerplate_elements = _find_boilerplate_elements(elements, blocks)
    candidate_blocks = [
        block for block in blocks if block.holder not in boilerplate_elements
    ]
    headlines = _find_headlines(title, candidate_blocks)
    main_flow = _find_main_flow(candidate_blocks, headlines)
    containers = {
        container
        for container in map(_get_container, candidate_blocks)
        if _get_flow_key(container) == main_flow
    }
    main_flow_elements = _with_descendants(elements, containers)

    content_ancestors = set(
        filter(_is_content_element, _with_ancestors(elements, containers))
    )
    content_elements = _with_descendants(
        elements,
        {el for el in content_ancestors if el.tag == "article"} or content_ancestors,
    )
    if not content_elements and main_flow in headlines:
        content_elements = main_flow_elements

    def score_markup(block: Block) -> float:
        if block.holder in boilerplate_elements:
            return IN_FURNITURE
        if block is headlines.get(main_flow):
            return AS_HEADLINE
        return (
            IN_CONTENT
            if block.element in content_elements
            else BESIDE_CONTENT if content_elements else 0.0
        )

    def compute_features(block: Block) -> tuple[float, ...]:
        text, tag = block.text, block.element.tag
        is_notice = len(text) <= MAX_NOTICE_CHARS and bool(NOTICE_PATTERN.search(text))
        text_features = (
            math.log(text.count(" ") + 2),
            block.link_share,
            _ends_sentence(block),
        )
        return (
            1.0,
            *text_features,
            tag in PROSE_TAGS,
            tag in HEADINGS,
            block.element in main_flow_elements,
            is_notice,
        )

    return np.reshape(
        list(map(compute_features, blocks)), (-1, len(PRIOR_WEIGHTS))
    ), np.array(list(map(score_markup, blocks)))


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_child_index: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        if i:
            yield i - 1, i, round(ADJACENCY_COST * CAPACITY_PER_UNIT)
        if block.element.parent in last_child_index:
            yield last_child_index[block.element.parent], i, round(
                SIBLING_COST * CAPACITY_PER_UNIT
            )
        last_child_index[block.element.parent] = i


def main_text(html: bytes, weights: np.ndarray) -> str:
    """Extract the content blocks of a UTF-8 page and join them with single spaces."""
    page = parse_page(html.decode(errors="replace"))
    blocks, (features, markup_scores) = page.blocks, _extract_block_features(page)
    terminal_capacities = (
        np.rint((features @ weights + markup_scores) * CAPACITY_PER_UNIT)
        .astype(int)
        .tolist()
    )
    # The markup already delimits boilerplate, so cuts along that boundary carry no penalty.
    is_boilerplate = (markup_scores == IN_FURNITURE).tolist()
    edges = (
        edge
        for edge in _smoothness_edges(blocks)
        if is_boilerplate[edge[0]] == is_boilerplate[edge[1]]
    )
    return " ".join(
        block.text
        for block, is_content in zip(
            blocks, min_cut_source_side(terminal_capacities, edges)
        )
        if is_content
    )


def _extract_labelled_blocks(html: bytes) -> list[np.ndarray]:
    """Return the features and label of each block labelled by markup. Features are rounded to reduce cardinality."""
    features, markup_scores = _extract_block_features(
        parse_page(html.decode(errors="replace"))
    )
    return list(
        np.column_stack([features.round(1), markup_scores > 0])[markup_scores != 0]
    )


def fit_block_classifier(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> np.ndarray:
    """Fit weights on up to ``max_pages`` of ``pages`` (``page_id``, ``html``). Without markup labels, return the prior."""
    docs = pages.select(
        F.col("page_id").alias("doc_id"),
        F.col("html").alias("text"),
        F.lit(0).alias("label"),
    )
    labelled_blocks = elementwise_udf(_extract_labelled_blocks, "array<array<double>>")(
        utf8()
    )
    examples = sample_labelled_documents(docs, docs, max_pages).select(
        F.explode(labelled_blocks).alias("example")
    )
    example_counts = sorted(examples.groupBy("example").count().collect())
    rows = np.reshape([row for row, _ in example_counts], (-1, len(PRIOR_WEIGHTS) + 1))
    counts = np.array([count for _, count in example_counts], float)
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    return fit_logistic(
        rows[:, :-1], rows[:, -1], counts, prior, l2=10 + PRIOR_STRENGTH * counts.sum()
    )


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace the ``text`` column with the ``main_text`` of each full ``html`` value, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Runtime is roughly linear for
    pages of any length and nesting depth. Blocks tied between the two labels are excluded. Duplicate
    rows get identical results, empty input gives empty output, and other columns pass through.
    """
    return pages.withColumn(
        "text",
        elementwise_udf(partial(main_text, weights=weights), "string")(utf8("html")),
    )
