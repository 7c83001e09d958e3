"""Parse an HTML page into leaf text blocks and extract features from each block's ancestors and text."""

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# HTML tags grouped by how the parser handles them.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_STYLING_TAGS = frozenset("b code em font i mark small span strong sub sup u".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CLOSED_BY_START = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in class, id and role attributes, grouped by the type of page section they indicate.
_HINT_WORDS = {
    "advert": "ad ads adv advert adverts advertisement advertising banner promo sponsor sponsored",
    "comments": "cmt cmts comment comments discussion disqus feedback replies reply respond responses",
    "edge": "bottom colophon contentinfo copyright foot footer ft hd header legal masthead top topbar",
    "form": "login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination tags toolbar",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "side": "aside byline complementary meta rail recommended related share side sidebar social teaser widget",
    "content": "article body content entry main post prose story text",
}
_HINTS = {
    word: f"hint:{hint}"
    for hint, words in _HINT_WORDS.items()
    for word in words.split()
}
_CONTENT_MARKERS = frozenset(["article", "main", "hint:content"])
_BOILERPLATE_MARKERS = (
    frozenset(
        ["aside", "dialog", "footer", "form", "header", "menu", "nav", *_HINTS.values()]
    )
    - _CONTENT_MARKERS
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies"
    r"|^(?:advertisement|sponsored|subscribe|sign up|log in|reply|(?:\d+ )?comments)\b"
)

# Score bonus for a headline, in characters of text, when selecting the core (main content) element.
_HEADLINE_CHARS = 400


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    marks: frozenset[str]
    style: str | None = None
    promise: float = 1.0
    is_link: bool = False
    is_unread: bool = False
    block: "_Element | None" = None
    first_block: int = 0
    n_blocks: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with the innermost element that contains all of it."""

    text: str
    element: _Element
    link_share: float


class _BlockParser(HTMLParser):
    """Lenient parser that, like browsers, accepts unclosed paragraphs, items and inline tags, and stray end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._current = _Element("root", None, frozenset())
        self._current.block = self._current
        self._open = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not (
            self._current.is_unread and not self._current.block.is_unread
        ):
            self._end_block()
            for implied_end_tag in ("p", *_CLOSED_BY_START.get(tag, ())):
                if self._current.block.tag == implied_end_tag:
                    self.handle_endtag(implied_end_tag)
        if tag == "br" and not self._current.is_unread:
            if self._after_break:
                self._end_block()
            self._pieces.append((" ", self._current))
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag] and not (
            tag in _STYLING_TAGS and self._current.tag in _BLOCK_TAGS
        ):
            self._leave()

    def handle_data(self, data: str) -> None:
        if not self._current.is_unread:
            self._pieces.append((data, self._current))
            self._after_break &= data.isspace()

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._current:
            self._leave()

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        markers, weight = _get_markers_and_weight(
            tag, attributes.get("class"), attributes.get("id"), attributes.get("role")
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_ignored = parent.is_unread or is_hidden or tag in _IGNORED_TAGS
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        element = _Element(
            tag,
            parent,
            markers,
            attributes.get("class"),
            parent.promise * weight,
            is_link,
            is_ignored,
        )
        element.block, element.first_block = (
            element if tag in _BLOCK_TAGS else parent.block
        ), len(self.blocks)
        self._current = element
        self._open[tag] += 1

    def _leave(self) -> None:
        element, self._current = self._current, self._current.parent
        self._open[element.tag] -= 1
        if element.tag in _BLOCK_TAGS and not element.is_unread:
            self._end_block()
        element.n_blocks = len(self.blocks) - element.first_block

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(data for data, _ in fragments).split())
        ):
            parents = {element for data, element in fragments if data.strip()}
            link_chars = sum(
                len(data.strip()) for data, element in fragments if element.is_link
            )
            parent = parents.pop()
            self.blocks.append(
                Block(
                    text,
                    parent.block if parents else parent,
                    min(link_chars / len(text), 1.0),
                )
            )


@lru_cache(maxsize=4096)
def _get_markers_and_weight(
    tag: str, *names: str | None
) -> tuple[frozenset[str], float]:
    """Return an element's markers (tag and hints) and the weight they apply to its content score."""
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(filter(None, names)))
    markers = frozenset(
        [tag, *(_HINTS[word.lower()] for word in words if word.lower() in _HINTS)]
    )
    return markers, (
        0.01
        if markers & _BOILERPLATE_MARKERS
        else (
            8.0
            if tag in _CONTENT_MARKERS
            else 2.0 if markers & _CONTENT_MARKERS else 1.0
        )
    )


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return the page's visible blocks in order, with character references decoded and whitespace collapsed.

    A block ends at a block element boundary or at two consecutive line breaks.
    """
    parser = _BlockParser()
    # The standard parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed((html or "").replace("<![", "<!_["))
    parser.close()
    return parser.blocks


def is_marked_as_article(block: Block) -> bool:
    """Return whether the block is inside an ``article``. Only headlines may have a boilerplate element in between."""
    element = block.element
    is_headline = block.element.block.tag == "h1"
    while (
        element.parent
        and element.tag != "article"
        and (is_headline or not element.marks & _BOILERPLATE_MARKERS)
    ):
        element = element.parent
    return element.tag == "article"


def extract_features(blocks: list[Block]) -> tuple[list[list[str]], list[int]]:
    """Return each block's feature names and its relation to the previous block.

    Ancestor features are relative to the page's *core*, the element with the most content text directly below it.
    Ancestors that also contain the core, such as a form wrapping the whole page, therefore do not penalize a block.
    The relation is 0 for siblings, 1 for blocks that share a nearby container and 2 otherwise.
    """
    if not blocks:
        return [], []
    tree = _CollapsedTree(blocks)
    features = []
    relations = []
    side = "before"
    containers = [None, None]
    for block in blocks:
        branch = tree.branch(block.element)
        side = "after" if branch.height == 0 else side
        zone, distance = (
            ("core", branch.depth) if branch.height == 0 else (side, branch.height)
        )
        region = (
            f"{zone}/{'furniture' if branch.marks & _BOILERPLATE_MARKERS else 'plain'}"
        )
        block_features = _extract_block_features(block)
        position_features = [
            region,
            f"{region}/{min(distance, 3)}",
            f"{region}/{branch.landmark}",
            f"{branch.landmark}/{block_features[0]}",
        ]
        features.append(
            [
                *position_features,
                *block_features,
                *(f"{region}/{feature}" for feature in block_features),
                *sorted(branch.marks),
            ]
        )

        prev_containers = containers
        containers = tree.containers(block)
        relations.append(
            0
            if prev_containers[0] is containers[0]
            else 1 if {*prev_containers} & {*containers} else 2
        )
    return features, relations


def _extract_block_features(block: Block) -> list[str]:
    return [
        f"tag:{block.element.block.tag}",
        f"words:{bisect((2, 4, 8, 16, 40), block.text.count(' ') + 1)}",
        f"links:{bisect((0.01, 0.4, 0.8), block.link_share)}",
        f"sentence:{block.text[-1] in '.!?。'}",
        f"stock_phrase:{len(block.text) < 200 and bool(_BOILERPLATE_PATTERN.search(block.text.lower()))}",
    ]


@dataclass(slots=True)
class _Branch:
    """The path to an element from its lowest common ancestor with the core.

    ``height`` is that ancestor's distance above the core, and ``landmark`` says whether it is inside the nearest
    element marked as content. ``depth`` and ``marks`` accumulate along the path below that ancestor.
    """

    height: int
    landmark: str
    depth: int = 0
    marks: frozenset[str] = frozenset()


class _CollapsedTree:
    """A view of the DOM tree that skips wrapper elements whose blocks all belong to a single child."""

    def __init__(self, blocks: list[Block]):
        self._outer: dict[_Element, _Element] = {}
        content_scores = Counter()
        for block in blocks:
            score = len(block.text) * (1 - block.link_share) + _HEADLINE_CHARS * (
                block.element.block.tag == "h1"
            )
            for container, weight in zip(self.containers(block), (1.0, 0.4)):
                content_scores[container] += weight * score * block.element.promise
        self._core = max(content_scores, key=content_scores.get)

        core_path = [self._core]
        while core_path[-1].parent:
            core_path.append(core_path[-1].parent)
        content_root = next(
            (element for element in core_path if element.marks & _CONTENT_MARKERS), None
        )
        self._branches, height = {}, 0
        for child, element in zip([self._core, *core_path], core_path):
            height += element.n_blocks > child.n_blocks
            landmark = (
                "unmarked"
                if not content_root
                else (
                    "inside" if element.n_blocks <= content_root.n_blocks else "outside"
                )
            )
            self._branches[element] = _Branch(height, landmark)

    def containers(self, block: Block) -> list[_Element]:
        """Return the nearest ancestor with multiple blocks, and the next ancestor with more blocks than that."""
        element = block.element.block
        nearest = element if element.n_blocks > 1 else self._around(element)
        return [nearest, self._around(nearest)]

    def branch(self, element: _Element) -> _Branch:
        path = []
        while element not in self._branches:
            path.append(element)
            element = element.parent
        branch = self._branches[element]
        for element in reversed(path):
            is_like_core = element.style and (element.tag, element.style) == (
                self._core.tag,
                self._core.style,
            )
            markers = (
                branch.marks
                | element.marks
                | ({"like_core"} if is_like_core else set())
            )
            depth = branch.depth + (element.n_blocks < element.parent.n_blocks)
            branch = self._branches[element] = _Branch(
                branch.height, branch.landmark, depth, markers
            )
        return branch

    def _around(self, element: _Element) -> _Element:
        if element not in self._outer:
            ancestor = element
            while ancestor.parent and ancestor.n_blocks <= element.n_blocks:
                ancestor = ancestor.parent
            self._outer[element] = ancestor
        return self._outer[element]
