"""Parse a web page into text blocks inside nested containers, and score the containers.

Like a browser, the parser tolerates missing, unmatched or truncated end tags. It runs in time
linear in the page size.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML element categories: containers can hold an article, blocks start a new text block, void
# elements have no content, and raw text elements have content that is not markup.
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup hr li menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies search "
    "share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Classes with these prefixes describe a state or a topic, such as "has-sidebar" or "tag-ads".
_MODIFIER_PREFIX = re.compile(r"(?:category|has|is|js|no|tag|with|without)[-_]")

# Weight multiplier applied for each nesting level between the text and the container being scored.
_DECAY = 0.6

# Score multipliers for article elements, main elements and elements with a content keyword.
_ARTICLE_EMPHASIS = 3.0
_MAIN_EMPHASIS = 1.5
_NAMED_EMPHASIS = 1.25

_MAX_PATH_STEPS = 40

_TAG = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | (?:[!?]|/(?![a-zA-Z]))[^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Container:
    """An element that may hold the article. ``path`` is stable across pages sharing a template."""

    parent: "Container | None"
    path: str
    is_furniture: bool = False
    in_furniture: bool = False
    emphasis: float = 1.0
    all_text: float = 0.0
    near_text: float = 0.0

    @property
    def score(self) -> float:
        """The content score, based on text length excluding links and boilerplate.

        Containers marked as content use the total length; others use the depth-decayed length.
        """
        if self.is_furniture:
            return 0.0
        if self.emphasis > 1:
            # Whole pages may be wrapped in boilerplate such as a form, so only apply a penalty.
            return self.all_text * self.emphasis * (0.1 if self.in_furniture else 1)
        return 0.0 if self.in_furniture else self.near_text


class Layout(NamedTuple):
    """The containers and text blocks of a page, both in document order."""

    containers: list[Container]
    blocks: list[tuple[Container, str]]

    def best(self, paths: Sequence[str] = ()) -> Container:
        """Return the highest-scoring container, preferring the innermost on a tie.

        Candidates are restricted to the first of ``paths`` present on the page, if any.
        """
        page_paths = {container.path for container in self.containers}
        path = next((path for path in paths if path in page_paths), None)
        candidates = [node for node in self.containers if path in (None, node.path)]
        best = max(candidates, key=lambda node: (node.score, len(node.path)))
        return best if best.score else candidates[0]

    def parts(self, paths: Sequence[str] = ()) -> list[Container]:
        """Return the :meth:`best` container and all others with its path, in document order.

        Boilerplate subtrees are excluded unless they also contain the best container.
        If the path is not in ``paths``, the other containers must be marked as content.
        """
        best = self.best(paths)
        eligible, container = set(), best
        while container:
            eligible.add(container)
            container = container.parent
        for container in self.containers:
            if container.parent in eligible and not container.is_furniture:
                eligible.add(container)
        return [
            node
            for node in self.containers
            if node.path == best.path and node in eligible
            if node is best
            or (not node.is_furniture and (best.path in paths or node.emphasis > 1))
        ]

    def text_in(self, *roots: Container) -> str:
        """Return the text under ``roots``, one block per line, excluding nested boilerplate."""
        included = set(roots)
        for container in self.containers:
            if container.parent in included and not container.is_furniture:
                included.add(container)
        return "\n".join(
            text for container, text in self.blocks if container in included
        )


def parse_layout(html: str) -> Layout:
    """Parse a page, decoding character references and collapsing whitespace."""
    parser, position = _LayoutParser(), 0
    while match := _TAG.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        is_end_tag, name, attributes = match.groups()
        position = match.end()
        if name is None:
            continue
        tag = name.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag in _RAW_TEXT_END:
            position = _RAW_TEXT_END[tag].search(html, position).end()
        elif tag not in ("html", "head", "body"):
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _Role(NamedTuple):
    step: str
    is_furniture: bool
    is_header: bool
    emphasis: float


class _Element(NamedTuple):
    tag: str
    block_tag: str
    container: Container
    is_muted: bool


class _LayoutParser:
    """Tracks the stack of open elements and assigns text to the innermost container."""

    def __init__(self) -> None:
        self._layout = Layout([Container(None, "body")], [])
        self._open = [_Element("", "", self._layout.containers[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_muted:
            self._parts.append(unescape(text))
            weight = 0 if self._open_tags["a"] else len(text.strip())
            element.container.all_text += weight
            element.container.near_text += weight

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
        if tag in _VOID_TAGS or (
            not is_block and f" {attributes}".endswith(('"/', "'/", " /"))
        ):
            return
        while is_block and (last := self._open[-1].block_tag) in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close(last)

        role, (_, block_tag, container, skip_text) = (
            _classify_element(tag, attributes),
            self._open[-1],
        )
        # A header inside an article holds its title. Any other header is site boilerplate.
        is_boilerplate = role.is_furniture or (
            role.is_header and not self._open_tags["article"]
        )
        if not is_block:
            skip_text |= is_boilerplate
        elif is_boilerplate or tag in _CONTAINER_TAGS:
            container = self._add_container(container, role, is_boilerplate)
        self._open.append(
            _Element(tag, tag if is_block else block_tag, container, skip_text)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            top_tag = self._open[-1].tag
            # A misnested inline end tag such as </b> does not close the blocks opened inside it.
            if (
                top_tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _BOILERPLATE_TAGS
            ):
                return
            self._open.pop()
            self._open_tags[top_tag] -= 1
            if top_tag == tag:
                return

    def finish(self) -> Layout:
        self._end_block()
        for container in reversed(self._layout.containers[1:]):
            if not container.is_furniture:
                container.parent.all_text += container.all_text
                container.parent.near_text += container.near_text * _DECAY
        return self._layout

    def _add_container(
        self, parent: Container, role: _Role, is_boilerplate: bool
    ) -> Container:
        at_max_depth = parent.path.count(">") >= _MAX_PATH_STEPS
        in_boilerplate = parent.is_furniture or parent.in_furniture
        # Inside boilerplate, trust only tag names: a comment can also have a "content" class.
        boost = (
            1.0 if in_boilerplate and role.emphasis < _MAIN_EMPHASIS else role.emphasis
        )
        path = parent.path if at_max_depth else f"{parent.path}>{role.step}"
        self._layout.containers.append(
            Container(parent, path, is_boilerplate, in_boilerplate, boost)
        )
        return self._layout.containers[-1]

    def _end_block(self) -> None:
        if self._parts:
            if words := "".join(self._parts).split():
                self._layout.blocks.append((self._open[-1].container, " ".join(words)))
            self._parts.clear()


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attribute_text: str) -> _Role:
    """Classify an element by its tag and attributes."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text.lower())
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not _MODIFIER_PREFIX.match(name)
    ]
    # Ignore heading ids, which repeat the heading text, as in "related-work".
    element_id = "" if re.fullmatch("h[1-6]", tag) else attrs.get("id", "")
    names = " ".join([*classes, element_id, attrs.get("role", "")])
    words = set(re.findall("[a-z]+", names))
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in attrs.get("style", "").replace(" ", "")
    )
    # Digits and class order vary between pages, so strip digits and sort to keep the path stable.
    path_classes = sorted(
        {re.sub(r"[\d>]+", "", name)[:40] for name in classes} - {""}
    )[:4]
    keyword_boost = _NAMED_EMPHASIS if words & _CONTENT_WORDS else 1.0
    return _Role(
        step=".".join([tag, *path_classes]),
        is_furniture=is_hidden
        or tag in _BOILERPLATE_TAGS
        or bool(words & _BOILERPLATE_WORDS),
        is_header=tag == "header" or "header" in words,
        emphasis={"article": _ARTICLE_EMPHASIS, "main": _MAIN_EMPHASIS}.get(
            tag, keyword_boost
        ),
    )
