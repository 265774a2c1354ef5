"""Extract the main text of web pages by composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's density is its
characters per tag, penalised by the share of characters and tags that belong to links. The main content is the
node with the largest sum of child densities. The minimum density on its path to the body is the threshold that
any additional content must reach.

Density alone can't distinguish an article from a long notice or comment, or associate a title with its text. So
boilerplate is removed first (see `page_furniture`), and the page title determines where the article begins.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.frames import add_computed_columns
from tallyhouse.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Node,
    parse_page,
)
from tallyhouse.llm.page_furniture import find_page_title, remove_boilerplate
from tallyhouse.llm.text import decode_strings

# Multiplier for density sums inside the <article> or <main> element that contains the title.
SEMANTIC_CONTENT_WEIGHT = 10


def extract_main_text(
    pages_df: DataFrame, min_share: float = 0.3, max_link_share: float = 0.8
) -> DataFrame:
    """Add `text`, the main text of `html`, and its length `n_chars` to every row, replacing columns of those names.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document order. Malformed
    HTML is parsed on a best-effort basis. A null page, or one without content, yields an empty string. Ties between
    density sums go to the first subtree.

    A node outside the best subtree is kept if it reaches the threshold and has `min_share` of the best density sum.
    A list or container inside is dropped if it is below the threshold and over `max_link_share` of it is link text.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        texts = [
            _extract_page_text(html, min_share, max_link_share)
            for html in decode_strings(html_batch)
        ]
        return {"text": texts, "n_chars": list(map(len, texts))}

    return add_computed_columns(
        pages_df, "html", extract_batch, "text string, n_chars long"
    )


def _extract_page_text(html: str, min_share: float, max_link_share: float) -> str:
    nodes = remove_boilerplate(parse_page(html))
    title = find_page_title(nodes)
    _compute_densities(nodes)
    densest = _find_densest_node(nodes[0], title, min_share)
    threshold = min(node.density for node in densest.path())
    menus = {
        node
        for node in nodes
        if node.density <= threshold and _is_menu(node, max_link_share)
    }

    main = _find_article_root(densest, nodes)
    if title and not _is_article_title(title, main, menus):
        title = None
    roots = {main, *_find_additional_content(nodes, main, title, threshold, min_share)}
    roots.update(_find_content_under_title(main, title) if title else [])
    roots.update(_find_preceding_headings(nodes, roots))
    excluded = menus.union(
        _find_peripheral_blocks(main, title, min_share) if title else []
    )

    content_nodes = set()
    for node in nodes:
        if (node in roots or node.parent in content_nodes) and node not in excluded:
            content_nodes.add(node)
    return " ".join(node.text for node in nodes if node.text and node in content_nodes)


def _compute_densities(nodes: list[Node]) -> None:
    """Aggregate counts bottom-up, then set each node's density and `best`, its subtree's node of largest density sum."""
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.link_tags += node.link_tags
        node.parent.children += 1
    page_link_share = max(nodes[0].link_chars, 1) / max(nodes[0].chars, 1)
    for node in reversed(nodes):
        node.density = _composite_density(node, page_link_share)
        if not node.best or node.density_sum >= node.best.density_sum:
            node.best = node
        if parent := node.parent:
            parent.density_sum += node.density
            if not parent.best or node.best.density_sum >= parent.best.density_sum:
                parent.best = node.best


def _composite_density(node: Node, page_link_share: float) -> float:
    """Compute a node's composite text density.

    As in the paper, zero denominators are treated as one. Lines separated by breaks are weighted like paragraphs.
    """
    if not node.chars:
        return 0.0
    tag_count = max(node.tags, node.children, 1)
    link_penalty = (
        node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
        + page_link_share * node.chars
    )
    inverse_link_share = (
        node.chars / max(node.link_chars, 1) * tag_count / max(node.link_tags, 1)
    )
    return (
        node.chars
        / tag_count
        * math.log(inverse_link_share, math.log(max(link_penalty, 1) + math.e))
    )


def _find_densest_node(body: Node, title: Node | None, min_share: float) -> Node:
    """Return the node with the largest density sum.

    If that node is only a layout wrapper, prefer the subtree containing the title, provided it is an <article> or
    <main> element or has at least `min_share` as much text as the rest of the wrapper.
    """
    densest = body.best
    if not title:
        return densest
    is_wrapper = densest.holds(title) and (
        densest is body or densest.first is not title.first
    )
    is_wrapper = is_wrapper and all(child.tag != "p" for child in densest.parts)
    for ancestor in title.path():
        content_chars = _count_non_link_chars(ancestor) - _count_non_link_chars(title)
        if ancestor.holds(densest):
            break
        if content_chars and ancestor.tag in ("article", "main"):
            if (
                is_wrapper
                or SEMANTIC_CONTENT_WEIGHT * ancestor.best.density_sum
                >= densest.density_sum
            ):
                return ancestor.best
        elif (
            content_chars
            and is_wrapper
            and content_chars
            >= min_share
            * (_count_non_link_chars(densest) - _count_non_link_chars(ancestor))
        ):
            return ancestor.best
    return densest


def _count_non_link_chars(node: Node) -> int:
    return node.chars - node.link_chars


def _is_menu(node: Node, max_link_share: float) -> bool:
    """Return whether the node is a link-heavy list or container, or a <div> directly wrapping a single link."""
    if node.link_chars <= max_link_share * node.chars:
        return False
    if node.link_tags > 1:
        return node.tag in LIST_TAGS or node.tag in CONTAINER_TAGS
    return node.tag == "div" and node.first.parent is node


def _find_article_root(densest: Node, nodes: list[Node]) -> Node:
    """Return the <article> that encloses or makes up most of `densest`, else the nearest container at or above it."""
    enclosing = next((node for node in densest.path() if node.tag == "article"), None)
    largest = max(
        (node for node in nodes if node.tag == "article"),
        key=lambda node: node.chars,
        default=None,
    )
    if (
        not enclosing
        and largest
        and 2 * largest.chars > densest.chars
        and densest in largest.path()
    ):
        return largest
    return enclosing or next(
        node for node in densest.path() if node.tag in CONTAINER_TAGS
    )


def _is_article_title(title: Node, main: Node, menus: set[Node]) -> bool:
    """Return whether `title` belongs to the article. A menu between the two marks it as the site title."""
    if main.holds(title):
        return True
    return title.place < main.place and not any(
        title.place < menu.place < main.place for menu in menus
    )


def _find_additional_content(
    nodes: list[Node],
    main: Node,
    title: Node | None,
    threshold: float,
    min_share: float,
) -> Iterator[Node]:
    """Yield the best subtrees of nodes whose entire path from the body reaches the density threshold.

    If there is a title, a subtree must follow it and either exceed the density sum of `main` or match its structure.
    """
    dense_nodes = {None}
    main_sum = main.best.density_sum
    main_signature = _get_structure_signature(main)[0]
    for node in nodes:
        if node.parent not in dense_nodes or node.density < threshold or not node.first:
            continue
        dense_nodes.add(node)
        candidate = node.best
        if main.tag == "article":
            if (
                node.tag == "article"
                and node.parent is main.parent
                and _get_structure_signature(node) == _get_structure_signature(main)
            ):
                yield node
        elif candidate.density_sum >= min_share * main_sum:
            is_similar = (
                len(candidate.parts) > 1
                and _get_structure_signature(candidate)[0] == main_signature
            )
            if not title or (
                candidate.place > title.place
                and main.tag != "main"
                and (is_similar or candidate.density_sum > main_sum)
            ):
                yield candidate


def _find_content_under_title(main: Node, title: Node) -> Iterator[Node]:
    """Yield the lead, non-container blocks and structurally similar blocks under `main`'s title, however short."""
    for node in main.path():
        parent = node.parent
        if (
            not parent
            or node.tag == "article"
            or (node.holds(title) and node.tag != "section")
        ):
            return
        for sibling in parent.parts:
            is_lead = sibling.place < node.place
            is_standalone = (
                sibling.tag not in CONTAINER_TAGS and parent.parent is not None
            )
            is_similar = (
                sibling.tag == node.tag == "section"
                or _get_structure_signature(sibling) == _get_structure_signature(node)
            )
            if (
                sibling is not node
                and sibling.last.place > title.place
                and (is_lead or is_standalone or is_similar)
            ):
                yield sibling


def _get_structure_signature(node: Node, depth: int = 3) -> list[tuple[str, str]]:
    """Return up to `depth` (tag, class) pairs on the path from a node to its first text run."""
    child_signature = (
        _get_structure_signature(node.parts[0], depth - 1)
        if node.parts and depth > 1
        else []
    )
    return [(node.tag, node.attributes.get("class", "")), *child_signature]


def _find_peripheral_blocks(
    main: Node, title: Node, min_share: float
) -> Iterator[Node]:
    """Yield <div> blocks before the title and, if `main` is the body, small ones after its last paragraph."""
    if main.tag == "article":
        return
    paragraphs = (
        [child for child in main.parts if child.tag == "p"] if not main.parent else []
    )
    for child in main.parts:
        is_trailing = (
            paragraphs
            and child.place > paragraphs[-1].place
            and child.chars < min_share * main.chars
        )
        if child.tag == "div" and (
            is_trailing
            or (child.last.place < title.place and 2 * child.chars < main.chars)
        ):
            yield child


def _find_preceding_headings(nodes: list[Node], roots: set[Node]) -> list[Node]:
    """Return the headings that directly precede any of the `roots`."""
    headings, pending_by_parent = [], {}
    for node in nodes:
        if node.tag in HEADING_TAGS:
            pending_by_parent.setdefault(node.parent, []).append(node)
        elif node.chars:
            preceding = pending_by_parent.pop(node.parent, [])
            headings += preceding if node in roots else []
    return headings
