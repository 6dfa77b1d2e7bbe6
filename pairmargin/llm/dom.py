"""Parse an HTML page into a tree of blocks and extract categorical features for each node."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p"}
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup li main menu nav ol pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
# The open blocks that each start tag implicitly closes, in addition to paragraphs and headings.
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": _CELL_TAGS | {"tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(_CELL_TAGS, _CELL_TAGS)

# Keywords in tag names, classes, IDs and ARIA roles that indicate an element's semantic role.
ARTICLE = "article"
ROLE_KEYWORDS = {
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    ARTICLE: "article content entry main post prose story",
    "comments": "comment commentlist comments discussion feedback replies reply responses reviews",
    "extras": "author byline date meta popular recommended related share sharing social tags",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "form": "form login newsletter search signup subscribe",
    "header": "banner brand head header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toc",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "sidebar": "aside complementary rail side sidebar widget widgets",
}
_ROLE_BY_KEYWORD = {
    word: role for role, words in ROLE_KEYWORDS.items() for word in words.split()
}
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_BOILERPLATE_PATTERN = re.compile(
    "©|advertisement|cookies|privacy policy|rights reserved|sign in|sponsored|subscribe"
)


@dataclass(slots=True)
class Node:
    """An element, or a text block if ``text`` is non-empty. Parents precede their children."""

    parent: int
    depth: int
    tag: str
    role: str | None = None
    text: str = ""
    chars: int = 0
    linked: int = 0


class _DomParser(HTMLParser):
    """Build the node list, tolerating missing and unmatched end tags as a browser would."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node(0, 0, "body")]
        # Stack of open elements: (tag, index of the node that receives its text, is visible).
        self._open = [("body", 0, True)]
        self._open_tags = Counter()
        self._pieces, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "hr") and self._open[-1][2]:
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while tag in _BLOCK_TAGS and self._implies_end(tag):
            self.handle_endtag(self.nodes[self._open[-1][1]].tag)
        attrs = dict(attrs)
        _, container, visible = self._open[-1]
        role = _infer_role(tag, attrs)
        is_standalone = (
            role
            and not self._pieces
            and self.nodes[container].tag not in _PARAGRAPH_TAGS
        )
        if tag in _BLOCK_TAGS or is_standalone:
            if visible:
                self.end_block()
            self.nodes.append(
                Node(container, self.nodes[container].depth + 1, tag, role)
            )
            container = len(self.nodes) - 1
        hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        self._open.append((tag, container, visible and not hidden))
        self._open_tags[tag] += 1

    def _implies_end(self, tag: str) -> bool:
        current_tag = self.nodes[self._open[-1][1]].tag
        should_close = (
            current_tag in _PARAGRAPH_TAGS
            or current_tag in _IMPLIED_END_TAGS.get(tag, ())
        )
        return should_close and self._open[-1][0] not in _SKIPPED_TAGS

    def handle_endtag(self, tag):
        while self._open_tags[tag]:
            if self._open[-1][1] != self._open[-2][1] and self._open[-2][2]:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        if self._open[-1][2] and (self._pieces or not data.isspace()):
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i, report=True):
        """Skip ``<![...>`` as browsers do. Some Python versions raise on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if text := " ".join("".join(self._pieces).split()):
            index = self._open[-1][1]
            container = self.nodes[index]
            link_chars = min(self._linked, len(text))
            block = Node(
                index,
                container.depth + 1,
                container.tag,
                None,
                text,
                len(text),
                link_chars,
            )
            self.nodes.append(block)
        self._pieces, self._linked = [], 0


def _infer_role(tag: str, attrs: dict) -> str | None:
    """Infer an element's role from its tag and attributes.

    Specific roles take precedence over ``ARTICLE``, so "post-comments" resolves to "comments".
    """
    if not attrs:
        return _ROLE_BY_KEYWORD.get(tag)
    attr_text = " ".join(
        attrs.get(name) or "" for name in ("role", "class", "id", "itemprop")
    )
    tokens = [*_NAME_TOKEN_PATTERN.findall(attr_text), tag]
    roles = [role for token in tokens if (role := _ROLE_BY_KEYWORD.get(token.lower()))]
    return min(roles, key=lambda role: role == ARTICLE, default=None)


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with total and link character counts per subtree."""
    parser = _DomParser()
    # Python rejects integers with thousands of digits. Such character references are invalid anyway.
    parser.feed(re.sub(r"&#\d{64,};?", "\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    for node in reversed(parser.nodes[1:]):
        parser.nodes[node.parent].chars += node.chars
        parser.nodes[node.parent].linked += node.linked
    return parser.nodes


def extract_node_features(nodes: list[Node]) -> list[list[tuple]]:
    """Return a fixed-length feature list for each node, covering its type, content and position."""
    regions, boilerplate_roles = _get_node_context(nodes)
    headings = [
        i for i, node in enumerate(nodes) if node.tag in ("h1", "h2") and not node.text
    ]
    headings = [
        i for i in headings if regions[i] == "inside" or not boilerplate_roles[i]
    ]
    title = min(headings, key=lambda i: nodes[i].tag, default=0)
    title_ancestors = _get_ancestors(nodes, title)
    total_non_link_chars = nodes[0].chars - nodes[0].linked
    densest = _find_densest_node(
        nodes,
        [bool(role) or r == "outside" for r, role in zip(regions, boilerplate_roles)],
    )
    densest_ancestors = _get_ancestors(nodes, densest)
    article_tag = next(
        (node.tag for node, r in zip(nodes, regions) if r == "inside"), None
    )

    in_densest, features = [False] * len(nodes), []
    for index, node in enumerate(nodes):
        in_densest[index] = index == densest or (index > 0 and in_densest[node.parent])
        is_text = bool(node.text)
        parent = nodes[node.parent]
        container = nodes[parent.parent] if is_text else parent
        if in_densest[index]:
            densest_relation = min(node.depth - nodes[densest].depth, 4)
        else:
            densest_relation = (
                "around"
                if index in densest_ancestors
                else "before" if index < densest else "after"
            )
        is_title = title and title in (index, node.parent)
        title_relation = (
            "is"
            if is_title
            else "around" if index in title_ancestors else index > title
        )
        zone = (is_text, regions[index], bool(boilerplate_roles[index]))
        boilerplate_match = (
            _BOILERPLATE_PATTERN.search(node.text.lower()) if node.chars < 300 else None
        )
        features.append(
            [
                ("zone", zone, article_tag == ARTICLE),
                ("aside", is_text, boilerplate_roles[index]),
                ("role", node.role),
                ("role around", zone, container.role, container.tag == "main"),
                ("tag", is_text, node.tag),
                ("tag in zone", zone, node.tag),
                ("core", zone, densest_relation),
                ("title", zone, title_relation),
                ("length", is_text, min(node.chars.bit_length() // 2, 5)),
                (
                    "share",
                    zone,
                    _ratio_bucket(node.chars - node.linked, total_non_link_chars),
                ),
                ("links", zone, _ratio_bucket(node.linked, node.chars)),
                (
                    "links around",
                    zone,
                    _ratio_bucket(container.linked, container.chars),
                ),
                (
                    "stock phrase",
                    zone,
                    in_densest[index],
                    boilerplate_match and boilerplate_match[0] == "©",
                ),
            ]
        )
    return features


def extract_article_blocks(nodes: list[Node]) -> list[str]:
    """Return the article's text blocks, or ``[]`` unless there is exactly one ``<article>``."""
    if sum(node.tag == ARTICLE and not node.text for node in nodes) != 1:
        return []
    contexts = zip(*_get_node_context(nodes))
    return [
        n.text
        for n, context in zip(nodes, contexts)
        if n.text and context == ("inside", None)
    ]


def _ratio_bucket(part: int, total: int) -> int:
    return 4 * part // (total + 1)


def _get_ancestors(nodes: list[Node], index: int) -> set[int]:
    ancestors = {index}
    while index:
        ancestors.add(index := nodes[index].parent)
    return ancestors


def _subtree_sums(
    nodes: list[Node], values: list[int], stop_role: str = ""
) -> list[int]:
    """Sum ``values`` over each subtree. Nodes with ``stop_role`` do not add to their ancestors."""
    totals = list(map(int, values))
    for index in reversed(range(1, len(nodes))):
        if nodes[index].role != stop_role:
            totals[nodes[index].parent] += totals[index]
    return totals


def _get_node_context(nodes: list[Node]) -> tuple[list[str], list[str | None]]:
    """Return each node's region relative to the marked article and its outermost non-article role.

    An element containing all titles and articles is treated as a layout wrapper, even if it has a
    role such as "form".
    """
    is_landmark = [
        node.tag == "h1" if node.text else node.role == ARTICLE for node in nodes
    ]
    landmark_counts = _subtree_sums(nodes, is_landmark, "header")
    boilerplate_roles = [None] * len(nodes)
    for index, node in enumerate(nodes):
        can_wrap = node.role not in ("comments", "header") and node.tag != "aside"
        min_landmarks = 1 if 2 * node.chars > nodes[0].chars else 2
        is_layout = (
            can_wrap and landmark_counts[index] == landmark_counts[0] >= min_landmarks
        )
        own_role = None if is_layout or node.role == ARTICLE else node.role
        boilerplate_roles[index] = boilerplate_roles[node.parent] or own_role

    article = _find_marked_article(nodes, boilerplate_roles)
    regions = ["outside" if article else "unmarked"] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        regions[index] = "inside" if index == article else regions[node.parent]
    return regions, boilerplate_roles


def _find_marked_article(nodes: list[Node], boilerplate_roles: list[str | None]) -> int:
    """Return the index of the best candidate with the article role, falling back to the root."""
    non_link_chars = [
        n.chars - n.linked if n.text and not role else 0
        for n, role in zip(nodes, boilerplate_roles)
    ]
    content_chars = _subtree_sums(nodes, non_link_chars)
    h1_counts = _subtree_sums(nodes, [node.tag == "h1" for node in nodes])
    scores = {
        index: (node.tag == ARTICLE, h1_counts[index] > 0)
        for index, node in enumerate(nodes)
        if node.role == ARTICLE
        and content_chars[index]
        and node.tag not in _PARAGRAPH_TAGS
    }
    best_score = max(scores.values(), default=None)
    candidates = [index for index, score in scores.items() if score == best_score]
    max_chars = max((content_chars[index] for index in candidates), default=0)
    large_candidates = (
        index for index in candidates if 2 * content_chars[index] >= max_chars
    )
    return max(large_candidates, key=lambda index: nodes[index].depth, default=0)


def _find_densest_node(nodes: list[Node], ignored: list[bool]) -> int:
    """Return the index of the element with the most non-link text in its direct paragraphs."""
    chars_by_node = Counter({0: 0})
    for index, node in enumerate(nodes):
        if node.text and not ignored[index]:
            parent = nodes[node.parent]
            is_paragraph = parent.chars == node.chars and parent.role != ARTICLE
            chars_by_node[parent.parent if is_paragraph else node.parent] += (
                node.chars - node.linked
            )
    return max(chars_by_node, key=chars_by_node.get)
