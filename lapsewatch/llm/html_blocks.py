"""Parse HTML into leaf text blocks and compute their features for main-text extraction."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a `<p>`.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Page regions are inferred from semantic tags and from common keywords in class, id or role.
TAG_TO_REGION = {
    "article": "content",
    "aside": "sidebar",
    "dialog": "notice",
    "footer": "footer",
    "form": "form",
    "header": "header",
    "main": "content",
    "menu": "menu",
    "nav": "menu",
}
REGION_KEYWORDS = {
    "advert": "ad ads adsense advert advertisement advertising promo promotion sponsor sponsored",
    "comments": "comment comments discussion feedback replies reply responses",
    "notice": "alert banner consent cookie cookies disclaimer gdpr modal notice overlay popup",
    "form": "form login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "sidebar": "aside complementary popular recommended related share side sidebar social widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "byline head header logo masthead meta top topbar",
    "content": "article body content entry main post story text",
}
PLAIN_REGIONS = frozenset({"none", "content"})

_KEYWORD_TO_REGION = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Modifier classes such as `has-sidebar` describe an element's context, not its own region.
_STATE_CLASS = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate long numeric references: int() rejects thousands of digits, and eight exceed Unicode.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
N_GAPS = 6


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element with its enclosing `tags` and `regions`, and its nearest `region`.

    `sealed` is true inside `NON_CONTENT_TAGS`, where nested block tags do not close outer blocks.
    """

    tag: str
    parent: "Element | None" = None
    tags: frozenset[str] = frozenset()
    regions: frozenset[str] = frozenset()
    region: str = "none"
    shown: bool = True
    sealed: bool = False
    in_link: bool = False
    first_block: int = 0
    stop_block: float = float("inf")


class Block(NamedTuple):
    """A text run with no nested block element; `gap` counts block tags since the previous run."""

    text: str
    element: Element
    link_share: float
    gap: int


def _infer_region(tag: str, attributes: dict[str, str | None]) -> str | None:
    attribute_text = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role")))
    )
    if not attribute_text or tag in ("html", "body"):
        return TAG_TO_REGION.get(tag)
    words = _NAME_WORDS.findall(_STATE_CLASS.sub("", attribute_text))
    matched_regions = {
        TAG_TO_REGION.get(tag),
        *(_KEYWORD_TO_REGION.get(word.lower()) for word in words),
    }
    return next(
        (region for region in REGION_KEYWORDS if region in matched_regions), None
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


class _BlockParser(HTMLParser):
    """Tracks open elements and collects text blocks, tolerating missing and unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._container = Element("page")
        self._open = [self._container]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = self._gap = 0

    def handle_starttag(self, tag, attrs):
        in_non_content = self._open[-1].sealed
        if tag in BLOCK_TAGS and not in_non_content:
            self.end_block()
            while self._container.tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._container.tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        enclosing = self._open[-1]
        attributes = dict(attrs)
        region = _infer_region(tag, attributes)
        element = Element(tag, self._container, in_link=enclosing.in_link or tag == "a")
        element.shown = (
            enclosing.shown
            and tag not in NON_CONTENT_TAGS
            and not _is_hidden(attributes)
        )
        element.sealed = in_non_content or tag in NON_CONTENT_TAGS
        self._open.append(element)
        self._open_tags[tag] += 1
        # Treat an advert as a separate block even if it uses an inline tag.
        if (tag in BLOCK_TAGS or region == "advert") and not element.sealed:
            if self._pieces:
                self.end_block()
            element.region = region or self._container.region
            element.regions = self._container.regions | {element.region}
            element.tags = self._container.tags | (BLOCK_TAGS & {tag})
            element.first_block = len(self.blocks)
            self._container = element

    def handle_endtag(self, tag):
        # Browsers treat an unmatched `</p>` as an empty paragraph, and `</br>` as a line break.
        if tag in ("p", "br") and not self._open_tags[tag]:
            self.handle_starttag(tag, [])
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._open[-1] is self._container:
                self.end_block()
                self._container.stop_block = len(self.blocks)
                self._container = self._container.parent
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data):
        if self._open[-1].shown:
            self._pieces.append(data)
            self._link_length += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do; the base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if text := " ".join("".join(self._pieces).split()):
            gap = min(self._gap, N_GAPS - 1)
            self.blocks.append(
                Block(text, self._container, self._link_length / len(text), gap)
            )
            self._gap = 0
        self._pieces, self._link_length, self._gap = [], 0, self._gap + 1


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html or ""))
    parser.close()
    parser.end_block()
    return parser.blocks


def _relative_position(block_index: int, element: Element | None) -> str:
    if element is None:
        return "unknown"
    if block_index < element.first_block:
        return "before"
    return "inside" if block_index < element.stop_block else "after"


def _find_landmarks(
    blocks: list[Block],
) -> tuple[Element | None, Element | None, Element | None]:
    """Return the main content element, the headline and the article container.

    The main content element has the most non-link text. The article container holds the headline
    and the text that follows it.
    """
    text_scores: Counter[Element | None] = Counter()
    for block in blocks:
        weight = 1 if block.element.regions <= PLAIN_REGIONS else 0.02
        text_scores[block.element.parent] += (
            weight * len(block.text) * (1 - block.link_share)
        )
    content = max(text_scores, key=text_scores.get)
    content_end = content.stop_block if content else len(blocks)
    headlines = [
        b.element
        for i, b in enumerate(blocks)
        if b.element.tag == "h1" and i < content_end
    ]
    article = headline = headlines[-1] if headlines else None
    while article and (
        article.region == "header" or article.stop_block <= headline.stop_block
    ):
        article = article.parent
    return content, headline, article


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the feature names for each block, based on its ancestors, text and position."""
    if not blocks:
        return []
    content, headline, article = _find_landmarks(blocks)
    # Ignore regions that wrap both the headline and the main content, such as a page-wide form.
    wrapper_regions = (
        (content.regions & headline.regions) - PLAIN_REGIONS
        if content and headline
        else set()
    )

    def featurize(block_index: int, block: Block) -> list[str]:
        text, element, link_density, _ = block
        nearest_region = "none" if element.region in wrapper_regions else element.region
        return [
            "bias",
            f"tag={element.tag}",
            f"parent={element.parent and element.parent.tag}",
            f"nearest={nearest_region},{element.tag == 'h1'}",
            *(f"ancestor={tag}" for tag in sorted(element.tags)),
            *(
                f"region={region}"
                for region in sorted(element.regions - wrapper_regions)
            ),
            f"words={min((text.count(' ') + 1).bit_length(), 7)}",
            f"links={min(math.ceil(link_density * 4), 4)}",
            f"sentence={text[-1] in '.!?'}",
            f"copyright={'©' in text}",
            f"core={_relative_position(block_index, content)},{element.parent is content}",
            f"headline={_relative_position(block_index, headline)}",
            f"story={_relative_position(block_index, article)},{element.parent is article}",
        ]

    return [featurize(block_index, block) for block_index, block in enumerate(blocks)]
