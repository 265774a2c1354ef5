"""Remove web page boilerplate that can be as text-dense as prose but is not part of the article.

Most boilerplate is identified by its tag, class, id or role. Unmarked reader comments and teasers are detected by
their structure: similar sibling entries after the article's first paragraph, each with a byline or a linked headline.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

from tallyhouse.llm.html_tree import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Node,
    prune,
)

# Boilerplate markers in a class, id or role. Words must match exactly, while stems also match as substrings.
BOILERPLATE_WORDS = frozenset(
    """nav topnav mainnav subnav sidenav menu topmenu mainmenu submenu header masthead banner contentinfo aside
    complementary widget related share social notice consent alert dialog popup modal subscribe ad ads sponsor
    sponsored promo comment reply replies""".split()
)
BOILERPLATE_STEMS = """navbar navigation breadcrumb pagination footer sidebar cookie newsletter advert comments
commentlist disqus""".split()
# Name prefixes that indicate a state or topic rather than the element's purpose: "has-sidebar", "tag-cookies".
MODIFIER_WORDS = frozenset("has with without no tag category".split())
# Name prefixes that mark a header as part of the article: "post-header".
ARTICLE_WORDS = frozenset("article post entry story content section".split())

ENTRY_TAGS = frozenset("article section div li".split())
PROSE_CHAR_THRESHOLD = 80

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Generated names such as "css-4ad7f" can contain short marker words by chance.
_GENERATED_SUFFIX = re.compile(r"[0-9][A-Za-z0-9]*+")
_BOILERPLATE_STEM_PATTERN = re.compile("|".join(BOILERPLATE_STEMS))
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|replies|leave a (?:reply|comment)|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)


def remove_boilerplate(nodes: list[Node]) -> list[Node]:
    nodes = prune(nodes, _find_marked_boilerplate(nodes))
    entries = {*_find_comments_and_teasers(nodes), *_find_comment_sections(nodes)}
    return (
        prune(nodes, _include_headings_and_wrappers(nodes, entries))
        if entries
        else nodes
    )


def find_page_title(nodes: list[Node]) -> Node | None:
    """Return the first `h1`, preferring those inside `article` or `main`, then unlinked ones (logos are often links)."""
    semantic_content = _find_semantic_content(nodes)
    titles = (node for node in nodes if node.tag == "h1" and node.first)
    return min(
        titles,
        key=lambda node: (node not in semantic_content, node.first.link_chars > 0),
        default=None,
    )


def _find_semantic_content(nodes: list[Node]) -> set[Node]:
    content_nodes = set()
    for node in nodes:
        if node.tag in ("article", "main") or node.parent in content_nodes:
            content_nodes.add(node)
    return content_nodes


def _find_marked_boilerplate(nodes: list[Node]) -> set[Node]:
    """Return the elements marked as boilerplate by their tag or attributes.

    Excludes an article's own header and content wrappers: elements that contain the main element, an article's
    title, or a title and most of the page's text.
    """
    semantic_content = _find_semantic_content(nodes)
    char_counts = Counter()
    h1_ancestors = set()
    heading_ancestors = set()
    wrappers = set()
    for node in reversed(nodes):
        char_counts[node.parent] += char_counts[node] + node.chars
        if node.tag == "h1" or node in h1_ancestors:
            h1_ancestors.add(node.parent)
        if node.tag in HEADING_TAGS or node in heading_ancestors:
            heading_ancestors.add(node.parent)
        if (
            node.tag == "main"
            or node in wrappers
            or (node.tag == "article" and node in h1_ancestors)
        ):
            wrappers.update((node, node.parent))
    if (title := find_page_title(nodes)) in semantic_content:
        wrappers.update(title.path())
    wrappers.update(
        node
        for node in h1_ancestors
        if node
        and node.tag in CONTAINER_TAGS
        and 2 * char_counts[node] > char_counts[None]
    )
    wrappers.update(
        node
        for node in heading_ancestors
        if node and node.tag == "form" and char_counts[node] > 0.9 * char_counts[None]
    )

    def is_boilerplate(node: Node) -> bool:
        markers = _get_boilerplate_markers(node)
        return bool(
            markers - {"header"}
            if node in semantic_content and node in heading_ancestors
            else markers
        )

    return {
        node
        for node in nodes
        if node.tag and node not in wrappers and is_boilerplate(node)
    }


def _get_boilerplate_markers(node: Node) -> set[str]:
    """Return the boilerplate markers in an element's tag, class, id and role.

    Heading attributes are ignored because a heading's id often just repeats its text.
    """
    markers = {node.tag} & BOILERPLATE_TAGS
    names = (
        ""
        if node.tag in HEADING_TAGS
        else " ".join(node.attributes.get(attr, "") for attr in ("class", "id", "role"))
    )
    for name in names.split():
        words = [
            word.lower()
            for word in _NAME_WORDS.findall(_GENERATED_SUFFIX.sub(" ", name))
        ]
        if words and words[0] not in MODIFIER_WORDS:
            matches = {
                word
                for word in words
                if word in BOILERPLATE_WORDS or _BOILERPLATE_STEM_PATTERN.search(word)
            }
            markers |= matches - {"header"} if words[0] in ARTICLE_WORDS else matches
    return markers


def _find_comments_and_teasers(nodes: list[Node]) -> Iterator[Node]:
    """Yield the comment and teaser entries that follow the article's first prose.

    Inside the article, ordinary lists have the same structure, so only nested `article` elements qualify. Entries
    with no preceding prose, such as the posts of a forum thread, are treated as content.
    """
    title = find_page_title(nodes) or next(
        (node for node in nodes if node.tag in HEADING_TAGS and node.first), None
    )
    first_prose = title and next(
        (node for node in nodes if node.place > title.last.place and _is_prose(node)),
        None,
    )
    if not first_prose:
        return
    common_ancestors = [node for node in title.path() if node.holds(first_prose)]
    article_root = next(
        (node for node in common_ancestors if node.tag == "article"),
        common_ancestors[0],
    )
    sibling_groups = defaultdict(list)
    for node in nodes:
        if node.tag in ENTRY_TAGS and node.first:
            if (
                (node.tag == article_root.tag == "article")
                if article_root.holds(node) and article_root.parent
                else _is_comment_or_teaser(node)
            ):
                sibling_groups[node.parent, node.tag, node.parts[0].tag].append(node)
    for siblings in sibling_groups.values():
        if len(siblings) > 1 and siblings[0].place > first_prose.place:
            yield from siblings


def _is_prose(node: Node) -> bool:
    return node.chars - node.link_chars > PROSE_CHAR_THRESHOLD or node.text.endswith(
        (".", "?", "!", "。")
    )


def _is_comment_or_teaser(node: Node) -> bool:
    """Check whether a block starts with a linked headline or a byline, or ends with a line of links such as "Reply"."""
    first, last = node.first, node.last
    if first is last:
        return False
    if first.parent.tag in HEADING_TAGS:
        return node.tag != "section" and 2 * first.link_chars > first.chars
    has_byline = not _is_prose(first) and (
        first.link_chars > 0 or first.parent.tag != "p"
    )
    return has_byline or (not _is_prose(last) and 2 * last.link_chars > last.chars)


def _find_comment_sections(nodes: list[Node]) -> Iterator[Node]:
    """The containers and lists that follow such a heading. Plain paragraphs are a section about comments."""
    for node in nodes:
        in_comments = False
        for child in node.parts:
            if in_comments and (child.tag in CONTAINER_TAGS or child.tag in LIST_TAGS):
                yield child
            else:
                in_comments = (
                    child.tag in HEADING_TAGS
                    and child.tag != "h1"
                    and bool(_COMMENTS_HEADING.fullmatch(child.first.text))
                )


def _include_headings_and_wrappers(nodes: list[Node], entries: set[Node]) -> set[Node]:
    """Return the entries, the subheadings directly before them, and any wrappers that contain nothing else."""
    to_remove = set(entries)
    for node in reversed(nodes):
        pairs = pairwise(node.parts)
        to_remove.update(
            [
                child
                for child, next_child in pairs
                if next_child in to_remove and child.tag in HEADING_TAGS - {"h1"}
            ]
        )
        if node.parent and node.parts and to_remove.issuperset(node.parts):
            to_remove.add(node)
    return to_remove
