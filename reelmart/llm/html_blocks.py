"""Parse HTML pages into leaf text blocks and build a feature vector for each block.

A block is a run of text uninterrupted by a block-level tag or line break. This module does not
remove boilerplate; it only drops content that a browser would not render.
"""

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from html.parser import HTMLParser
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.arrays import bounds_of
from reelmart.llm.words import split_words, build_term_vectors

# HTML tags by layout role. Container and paragraph tags end a block; all others are inline.
_CONTAINER_TAGS = "body div section article main aside nav header footer form dialog center td".split()
_PARAGRAPH_TAGS = (
    "p h1 h2 h3 h4 h5 h6 ul ol menu li dl dt dd blockquote pre table caption tr th figure "
    "figcaption address details summary fieldset legend label button"
).split()
_IGNORED_TAGS = {
    *"title script style noscript template svg iframe object select textarea".split()
}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Keywords in tags, classes, ids and roles that commonly identify each kind of page section.
CUE_WORDS = {
    "content": "article main content post entry story text body prose",
    "header": "header masthead topbar banner logo branding",
    "navigation": "nav navigation navbar menu breadcrumb breadcrumbs crumbs pagination pager skip",
    "sidebar": "aside sidebar side rail widget complementary related popular recommended teaser",
    "footer": "footer foot contentinfo copyright legal colophon",
    "notice": "dialog cookie cookies consent gdpr notice alert modal popup overlay disclaimer",
    "advert": "ad ads adv advert advertisement adsbygoogle sponsor sponsored promo promotion",
    "form": "form search newsletter subscribe signup login",
    "sharing": "share sharing social tags toolbar",
    "comments": "comment comments commentlist discussion disqus reply replies respond responses",
}

# A tag-path bitmask encodes all tags and cues on the path, followed by the innermost tag and cues.
_TAG_BITS = {
    tag: 1 << index for index, tag in enumerate(_CONTAINER_TAGS + _PARAGRAPH_TAGS)
}
_CUE_BITS = {
    word: 1 << len(_TAG_BITS) + index
    for index, words in enumerate(CUE_WORDS.values())
    for word in words.split()
}
_INNERMOST_BIT_OFFSET = len(_TAG_BITS) + len(CUE_WORDS)
_PATH_BYTES = -(-2 * _INNERMOST_BIT_OFFSET // 8)
_CONTAINER_BITS = sum(_TAG_BITS[tag] for tag in _CONTAINER_TAGS)
_BOILERPLATE_BITS = sum(set(_CUE_BITS.values())) - _CUE_BITS["content"]
_NUM_LAYOUT_COUNTS = 14
_WORD_HASH_BUCKETS = 128

# Matches the words in identifiers such as `top-menu` or `adSlot2`, but not letters within a hash.
_NAME_PARTS = re.compile(r"(?:(?<![^\W_])[a-z]++|[A-Z][a-z]++|[A-Z]++)(?!\d++[a-z])")
_UNFINISHED_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ParsedPage(NamedTuple):
    """The text, tag-path bitmask and layout counts of each block in a page."""

    texts: list[str]
    paths: list[int]
    places: list[tuple]

    def marked_as_main(self) -> list[bool] | None:
        """Return per-block main-content labels from the page's landmarks, or None if ambiguous."""
        in_article = [bool(path & _TAG_BITS["article"]) for path in self.paths]
        in_boilerplate = [bool(path & _BOILERPLATE_BITS) for path in self.paths]
        return (
            in_article
            if any(in_article)
            and all(a != b for a, b in zip(in_article, in_boilerplate))
            else None
        )


def read_page(html: str) -> ParsedPage:
    """Parse a page's visible blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    return parser.finish()


def vectorise_blocks(pages: Sequence[ParsedPage]) -> tuple[np.ndarray, np.ndarray]:
    """Return per-block features (tag path, layout, hashed words) and each page's row offsets."""
    bounds = bounds_of([len(page.texts) for page in pages])
    texts, paths, layout_counts = (
        list(chain.from_iterable(field)) for field in zip(*pages)
    )
    packed = b"".join(path.to_bytes(_PATH_BYTES, "little") for path in paths)
    path_bits = np.unpackbits(
        np.frombuffer(packed, np.uint8).reshape(-1, _PATH_BYTES), axis=1
    )
    words = split_words(pc.utf8_lower(pa.array(texts, pa.large_string())))
    term_vectors = build_term_vectors(words.hashes(), words.bounds, _WORD_HASH_BUCKETS)
    layout_features = _compute_layout_features(
        np.array(layout_counts, np.int64).reshape(-1, _NUM_LAYOUT_COUNTS).T, bounds
    )
    return (
        np.hstack([path_bits, layout_features, term_vectors], dtype=np.float32),
        bounds,
    )


def _compute_layout_features(
    layout_counts: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute size, link density and DOM structure features for blocks and enclosing regions."""
    (
        length,
        link_length,
        is_sentence,
        is_title,
        is_headline,
        in_boilerplate,
        depth,
        lca_depth,
        *regions,
    ) = layout_counts
    start, end = (
        np.repeat(offsets, np.diff(bounds)) for offsets in (bounds[:-1], bounds[1:])
    )
    prose, links, headlines = map(
        bounds_of, (length - link_length, link_length, is_headline)
    )
    steps_in = depth - lca_depth
    steps_out = depth - np.roll(lca_depth, -1)
    features = [
        np.log1p(length) / 4 - 1,
        link_length / length,
        is_sentence,
        is_title,
        in_boilerplate,
    ]
    features += [
        steps > threshold for steps in (steps_in, steps_out) for threshold in range(4)
    ]
    features += [headlines[1:] > headlines[start], headlines[end] > headlines[1:]]
    for first, last in zip(start + regions[::2], start + regions[1::2]):
        region_prose = prose[last] - prose[first]
        region_links = links[last] - links[first]
        features += [
            region_prose / np.maximum(prose[end] - prose[start], 1),
            region_links / (region_prose + region_links),
            (last - first) / (end - start),
            headlines[last] > headlines[first],
        ]
    return np.stack(features, axis=1)


class _Element:
    """A DOM element spanning the blocks from `first` (inclusive) to `last` (exclusive)."""

    __slots__ = (
        "first",
        "last",
        "depth",
        "path",
        "cues",
        "vector",
        "box",
        "outer_box",
        "clutter",
    )

    def __init__(self, parent: "_Element | None", tag_bit: int, cues: int, first: int):
        self.first = self.last = first
        if parent is None:
            self.depth = self.path = self.cues = self.vector = 0
            self.box = self.outer_box = self.clutter = self
            return
        self.depth = parent.depth + 1
        self.path = parent.path | tag_bit | cues
        self.cues = cues or parent.cues
        self.vector = self.path | (tag_bit | self.cues) << _INNERMOST_BIT_OFFSET
        is_container = tag_bit & _CONTAINER_BITS
        self.box, self.outer_box = (
            (self, parent.box) if is_container else (parent.box, parent.outer_box)
        )
        self.clutter = self if cues & _BOILERPLATE_BITS else parent.clutter


class _BlockParser(HTMLParser):
    """Parser that tracks open elements, tolerating missing or unmatched end tags as browsers do."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "noscript", "iframe")

    def __init__(self):
        super().__init__()
        self._holder = _Element(None, 0, 0, 0)
        self._stack: list[tuple[str, _Element, bool]] = []
        self._open: Counter[str] = Counter()
        self._unseen, self._title = False, ""
        self._parts: list[str] = []
        self._linked = self._joint = 0
        self._blocks: list[tuple[str, _Element, int, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._unseen:
                self._end_block()
            return
        names, is_hidden = tag, tag in _IGNORED_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and tag != "body":
                names += f" {value}"
            elif (
                name == "hidden"
                or name == "style"
                and _HIDING_STYLE.search(value or "")
            ):
                is_hidden = tag not in ("html", "body")
        tag_bit = _TAG_BITS.get(tag)
        if tag_bit or tag == "a":
            self.handle_endtag("p" if tag_bit else "a")
            while self._stack and self._stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        self._stack.append((tag, self._holder, self._unseen))
        self._open[tag] += 1
        self._unseen |= is_hidden
        if tag_bit and not self._unseen:
            self._end_block()
            self._holder = _Element(
                self._holder, tag_bit, _extract_cue_bits(names), len(self._blocks)
            )

    def handle_endtag(self, tag: str) -> None:
        if self._open.get(tag):
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            if self._open.get("a"):
                self._linked += len(data)
        elif not self._title and self._open.get("title"):
            self._title = " ".join(data.split())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, since HTML has no marked sections."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> ParsedPage:
        """Close all open elements and return the parsed page, discarding truncated markup."""
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            self.close()
        while self._stack:
            self._close_innermost()
        self._end_block()
        self._holder.last = len(self._blocks)
        page = ParsedPage([], [], [])
        for text, element, link_length, lca_depth in self._blocks:
            inner = element.box
            outer = element.outer_box
            boilerplate = element.clutter
            flags = [text[-1] in ".!?", text[:40] in self._title]
            flags += [
                element.path & bits > 0 for bits in (_TAG_BITS["h1"], _BOILERPLATE_BITS)
            ]
            regions = (
                inner.first,
                inner.last,
                outer.first,
                outer.last,
                boilerplate.first,
                boilerplate.last,
            )
            page.texts.append(text)
            page.paths.append(element.vector)
            page.places.append(
                (len(text), link_length, *flags, element.depth, lca_depth, *regions)
            )
        return page

    def _close_innermost(self) -> str:
        tag, parent, self._unseen = self._stack.pop()
        self._open[tag] -= 1
        if parent is not self._holder:
            self._end_block()
            self._holder.last = len(self._blocks)
            self._holder, self._joint = parent, min(self._joint, parent.depth)
        return tag

    def _end_block(self) -> None:
        """Flush the buffered text as a block.

        `_joint` is the depth of the lowest common ancestor (LCA) of this and the previous block.
        """
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._blocks.append(
                    (text, self._holder, min(self._linked, len(text)), self._joint)
                )
                self._joint = self._holder.depth
            self._parts, self._linked = [], 0


@lru_cache(1 << 12)
def _extract_cue_bits(names: str) -> int:
    return sum({_CUE_BITS.get(part.lower(), 0) for part in _NAME_PARTS.findall(names)})
