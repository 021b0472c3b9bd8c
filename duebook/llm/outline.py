"""Parse a web page into an outline of its containers and non-boilerplate text blocks."""

import html
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum

import xxhash

# HTML tags grouped by role.
_CONTAINER_TAGS = frozenset("article div main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS.union("blockquote p pre td th".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | _PROSE_TAGS).union(
    "address aside br caption center dd details dialog dl dt fieldset figcaption figure footer "
    "form header hgroup hr li menu nav ol summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Words in a class, id or role that mark menus, footers, sidebars, notices, adverts and comments.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Class names such as "has-sidebar" and "tag-ads" describe the page rather than the element.
_INCIDENTAL_CLASS = re.compile(r"(?:category|has|is|no|tag|with)[-_]")
# Name segments that contain a digit, as in "post-17" and "css-4ad9", vary between pages.
_GENERATED_PART = re.compile(r"(?<![^\W_])[^\W\d_]*+\d[^\W_]*+")
_NAME_WORD = re.compile(
    r"(?:[A-Z]|(?<![^\W_]))[a-z]++(?!\d++[A-Za-z])|[A-Z]++(?![a-z\d])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A numeric character reference with thousands of digits would make ``html.unescape`` raise.
_OVERLONG_NUMERIC_ENTITY = re.compile(r"&#[0-9]{64,};?")

# A container inherits this fraction of its children's weight, so a wrapper outscores its best
# child only if it adds substantial text. Articles and containers with a title get a bonus.
_INHERITED_SHARE = 0.75
_ARTICLE_BONUS = 2.0
_TITLE_BONUS = 1.5
# List items and bare text above this link density are treated as navigation.
_MAX_LINK_DENSITY = 0.7


class _ExclusionLevel(IntEnum):
    """Reasons for excluding text from the main content, ordered from weakest to strongest."""

    NONE = 0
    ARTICLE_HEADER = 1
    FORM = 2
    NAMED_FURNITURE = 3
    FURNITURE = 4


# These tags override an inherited exclusion up to the given level. An article's header contains its
# title, and some sites wrap a whole page in a form, or in an element named after its sidebar.
_EXCLUSION_OVERRIDES = {
    **dict.fromkeys(_HEADING_TAGS, _ExclusionLevel.ARTICLE_HEADER),
    "article": _ExclusionLevel.FORM,
    "main": _ExclusionLevel.NAMED_FURNITURE,
}


@dataclass
class _Container:
    """A container element. ``path`` hashes the normalised tags and names from the root to it."""

    path: int
    parent: int
    is_article: bool = False
    in_content: bool = False
    has_title: bool = False
    weight: float = 0.0
    unnamed_children: int = 0

    def score(self) -> float:
        return (
            self.weight * _ARTICLE_BONUS**self.is_article * _TITLE_BONUS**self.has_title
        )


@dataclass
class _Element:
    """An open element. ``block`` is the depth of the nearest open block element."""

    tag: str
    block: int
    container: int
    cover: _ExclusionLevel
    linked: bool


class OutlineParser:
    """Linear-time HTML parser that tolerates malformed and deeply nested markup."""

    def __init__(self, markup: str):
        self._containers = [_Container(path=0, parent=0)]
        self._blocks: list[tuple[int, str]] = []
        self._open = [_Element("body", 0, 0, _ExclusionLevel.NONE, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked_size = 0

        parts = _MARKUP.split(markup.removeprefix("\N{BYTE ORDER MARK}"))
        self._read(parts[0])
        for closing, tag, raw_attrs, text in zip(
            *(parts[group::5] for group in (2, 3, 4, 5))
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
            if text:
                self._read(text)
        self._end_block()
        for container in reversed(self._containers[1:]):
            self._containers[container.parent].weight += (
                _INHERITED_SHARE * container.weight
            )

    def best_path(self) -> int:
        """Return the path of the highest-scoring container, or 0 if that is the page root."""
        return max(self._containers, key=_Container.score).path

    def text(self, paths: Sequence[int]) -> str:
        """Return the text under the first matching path, falling back to ``best_path``."""
        page_paths = {container.path for container in self._containers}
        path = next((path for path in paths if path in page_paths), self.best_path())
        in_subtree = [path == 0]
        for container in self._containers[1:]:
            in_subtree.append(container.path == path or in_subtree[container.parent])
        return "\n".join(
            text
            for container_index, text in self._blocks
            if in_subtree[container_index]
        )

    def _read(self, text: str) -> None:
        element = self._open[-1]
        if not element.cover:
            if "&" in text:
                text = html.unescape(
                    _OVERLONG_NUMERIC_ENTITY.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._pieces.append(text)
            if element.linked:
                self._linked_size += sum(map(str.isalnum, text))

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        link_chars = self._linked_size
        self._pieces, self._linked_size = [], 0
        block = self._open[self._open[-1].block]
        link_density = link_chars and link_chars / sum(map(str.isalnum, text))
        if text and (block.tag in _PROSE_TAGS or link_density <= _MAX_LINK_DENSITY):
            self._blocks.append((block.container, text))
            container = self._containers[block.container]
            container.weight += len(text) * (1 - link_density)
            container.has_title |= block.tag == "h1"

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block].tag, ()
            ):
                self._close(self._open[-1].block)
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS or raw_attrs.endswith("/"):
            return
        parent, depth = self._open[-1], len(self._open)
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        names = _extract_names(attrs) if attrs else []
        exclusion = (
            _ExclusionLevel.NONE
            if parent.cover <= _EXCLUSION_OVERRIDES.get(tag, 0)
            else parent.cover
        )
        parent_container = self._containers[parent.container]
        exclusion = max(
            exclusion,
            _get_exclusion_level(tag, attrs, names, parent_container.in_content),
        )
        container_index = parent.container
        if tag in _CONTAINER_TAGS and not parent_container.is_article:
            container_index = self._add_container(tag, names, parent.container)
        block_depth = depth if tag in _BLOCK_TAGS else parent.block
        self._open.append(
            _Element(
                tag,
                block_depth,
                container_index,
                exclusion,
                parent.linked or "href" in attrs,
            )
        )
        self._depths[tag].append(depth)

    def _add_container(self, tag: str, names: list[str], parent_index: int) -> int:
        parent = self._containers[parent_index]
        path_segment = sorted({_GENERATED_PART.sub("#", name) for name in names})
        if not path_segment and tag in ("div", "td"):
            parent.unnamed_children += 1
            path_segment = [str(parent.unnamed_children)]
        path = (
            xxhash.xxh3_64_intdigest(
                " ".join([tag, *path_segment]).encode(), parent.path
            )
            >> 1
        )
        in_content = parent.in_content or tag in ("article", "main")
        self._containers.append(
            _Container(path, parent_index, tag == "article", in_content)
        )
        return len(self._containers) - 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        depths = self._depths.get(tag)
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or depths[-1] > self._open[-1].block
        ):
            self._close(depths[-1])

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _extract_names(attrs: dict[str, str]) -> list[str]:
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    return [name for name in names if not _INCIDENTAL_CLASS.match(name)]


def _get_exclusion_level(
    tag: str, attrs: dict[str, str], names: list[str], in_content: bool
) -> _ExclusionLevel:
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return _ExclusionLevel.FURNITURE
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    if tag != "main" and words & _BOILERPLATE_WORDS:
        return _ExclusionLevel.NAMED_FURNITURE
    if tag == "header" or ("header" in words and tag not in _HEADING_TAGS):
        return (
            _ExclusionLevel.ARTICLE_HEADER
            if in_content
            else _ExclusionLevel.NAMED_FURNITURE
        )
    return _ExclusionLevel.FORM if tag == "form" else _ExclusionLevel.NONE
