"""Extract a web page's main text by scoring the containers of its paragraphs."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.llm.rows import to_valid_text
from splicemill.plans.tasks import ship_package

# HTML tags by category: headings, text blocks, and containers of other blocks.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd caption figcaption address summary".split()
)
GROUPING_TAGS = set("blockquote dl figure ol table tbody tfoot thead tr ul".split())
SECTION_TAGS = set(
    "article body center details div fieldset hgroup html main section td th".split()
)
# Boilerplate blocks, elements whose content is not page text, and void elements.
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
VOID_TAGS = set(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | SECTION_TAGS | BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes, in addition to an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog disclaimer footer header masthead"
    " menu modal nav navbar navigation newsletter notice pager pagination popup promo related"
    " replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Generic layout words ignored when classifying a name: "share-bar" is treated as "share".
LAYOUT_WORDS = set(
    "area bar block body bottom box button buttons container content form inner item items left"
    " link links list panel right section slot text thread top unit wrap wrapper".split()
)
# Names that mark main content. Alongside these, "sidebar-left" or "comments-open" is a modifier.
CONTENT_NAMES = set("article content entry layout main page post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Truncate numeric character references: eight digits already exceed the Unicode range, and Python
# raises an error when converting thousands of digits to an int.
NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
UNFINISHED_MARKUP_PATTERN = re.compile(r"<[a-zA-Z!/?]")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fractions of a paragraph's score propagated to its container and each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CHARS_PER_POINT = 100
ARTICLE_FACTOR = 3
# Score multipliers for text under an element whose name marks it as boilerplate, or only hints so.
BOILERPLATE_NAME_WEIGHT = 0.02
BOILERPLATE_HINT_WEIGHT = 0.25
MIN_SIBLING_SCORE_RATIO = 0.2
MAX_SIBLING_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the ``main_text`` of ``html``, replacing any existing one.

    A null or empty page, or one without an article, produces an empty string. Pages are parsed in
    full regardless of length or depth, so each must fit in a task's memory. Rows are processed
    independently with no shuffle. Duplicate rows and other columns are preserved, and empty input
    produces empty output.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array((main_text(html.as_py()) for html in html_batch), pa.string())

    return pages.withColumn("text", extract_batch(to_valid_text("html")))


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed.

    Paragraphs are scored by length and comma count. Scores propagate to ancestors, whose totals are
    discounted by link density. The highest-scoring container is kept, along with siblings that
    score well or contain prose. Ties go to the first container in document order.

    Semantic boilerplate tags are excluded from both scoring and output. A class or id only lowers
    the score of the text under it, so it never removes the best container or part of a sentence.
    Within the article, link lists and blocks whose names mark them as boilerplate are dropped.
    """
    page = _PageParser(html)
    blocks = [block for block in page.blocks if not block.owner.excluded]
    if not blocks:
        return ""
    _score_elements(page.elements, blocks)
    best = max(page.elements, key=_Element.score)
    if not best.score():
        return ""
    min_sibling_score = MIN_SIBLING_SCORE_RATIO * best.score()
    ancestor = best
    while ancestor:
        ancestor.naming, ancestor = 1.0, ancestor.parent
    best = best.article or best
    while best.parent and (
        best.tag in GROUPING_TAGS or best.parent.chars == best.chars
    ):
        best = best.parent

    for element in page.elements:
        if element.parent is best.parent:
            element.kept = element is best or _is_content_sibling(
                element, best, min_sibling_score
            )
        elif element.parent:
            element.kept = element.parent.kept and not element.is_insert()
    return "\n".join(block.text for block in blocks if block.owner.kept)


@dataclass(eq=False, slots=True)
class _Element:
    """A block-level element with text statistics aggregated over its subtree."""

    tag: str
    parent: "_Element | None"
    article: "_Element | None" = None
    furniture: bool = False
    naming: float = 1.0
    weight: float = 1.0
    wraps_content: bool = False
    has_paragraph: bool = False
    excluded: bool = False
    kept: bool = False
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        factor = ARTICLE_FACTOR if self.article or self.tag == "main" else 1
        return factor * self.points * (1 - self.link_density())

    def is_insert(self) -> bool:
        """Return whether this block is embedded boilerplate. A name hint alone is not enough."""
        if self.naming == BOILERPLATE_NAME_WEIGHT:
            return not self.wraps_content
        if self.tag not in ("div", "ol", "section", "ul"):
            return False
        if self.naming == BOILERPLATE_HINT_WEIGHT:
            return (
                not self.has_paragraph or self.link_density() > MAX_SIBLING_LINK_DENSITY
            )
        return self.link_density() > MENU_LINK_DENSITY


class _Block(NamedTuple):
    owner: _Element
    text: str
    link_chars: int


class _OpenTag(NamedTuple):
    tag: str
    block: _Element
    unread: bool
    in_link: bool


class _PageParser(HTMLParser):
    """Parse a page into ordered block elements and text blocks, tolerating malformed markup."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [_Element("page", None)]
        self.blocks = []
        self._open = [_OpenTag("", self.elements[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        self.feed(NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html))
        # Drop an unterminated tag or comment, as browsers do. close() would rescan it repeatedly.
        if not UNFINISHED_MARKUP_PATTERN.match(self.rawdata):
            self.close()
        self._end_block()
        self._exclude_furniture()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS and not self._open[-1].unread:
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        _, block, is_ignored, in_link = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_ignored = is_ignored or tag in IGNORED_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS:
            name_weight = (
                1.0 if tag in HEADING_TAGS else _compute_name_weight(attributes)
            )
            block = _Element(
                tag, block, block.article, tag in BOILERPLATE_TAGS, name_weight
            )
            block.article = block.article or (block if tag == "article" else None)
            self.elements.append(block)
        in_link = in_link or (tag == "a" and "href" in attributes)
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenTag(tag, block, is_ignored, in_link))

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if tag in BLOCK_TAGS or self._open[depth].block is not self._open[-1].block:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append(data)
            if self._open[-1].in_link:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises an error on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(_Block(self._open[-1].block, text, self._link_chars))
        self._pieces, self._link_chars = [], 0

    def _exclude_furniture(self) -> None:
        """Exclude boilerplate unless it wraps the main content or contains an article heading."""
        for element in reversed(self.elements[1:]):
            is_headline = element.tag == "h1" and element.article is not None
            element.wraps_content |= is_headline or element.tag in ("main", "body")
            element.parent.wraps_content |= element.wraps_content
            element.parent.has_paragraph |= (
                element.has_paragraph or element.tag in PARAGRAPH_TAGS
            )
        for element in self.elements[1:]:
            parent = element.parent
            in_boilerplate = (
                parent.furniture or parent.naming == BOILERPLATE_NAME_WEIGHT
            )
            in_article = parent.article not in (None, parent)
            in_article_header = in_boilerplate and in_article and parent.wraps_content
            is_boilerplate = element.furniture or parent.excluded or in_article_header
            element.excluded = is_boilerplate and not (
                element.wraps_content or _is_section_heading(element)
            )
            element.weight = parent.weight * (
                1 if element.wraps_content else element.naming
            )


def _is_section_heading(element: _Element) -> bool:
    """Return whether the element is a heading in a section header rather than the site header."""
    if element.tag not in HEADING_TAGS or element.parent.tag != "header":
        return False
    container = element.parent.parent
    return not container.excluded and (
        container.tag == "section" or container.article is not None
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _compute_name_weight(attributes: dict[str, str]) -> float:
    """Return the score multiplier for an element's class, id and role names.

    Names are classified by their last non-layout word, so "related-work" is only a hint.
    """
    raw_names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    names = MODIFIER_CLASS_PATTERN.sub("", raw_names).split()
    weight = 1.0
    for name in names:
        words = [
            w
            for w in map(str.lower, NAME_WORD_PATTERN.findall(name))
            if w not in LAYOUT_WORDS
        ]
        if BOILERPLATE_WORDS.intersection(words[-1:]) and CONTENT_NAMES.isdisjoint(
            names
        ):
            return BOILERPLATE_NAME_WEIGHT
        if BOILERPLATE_WORDS.intersection(words):
            weight = BOILERPLATE_HINT_WEIGHT
    return weight


def _score_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    for owner, text, link_chars in blocks:
        owner.chars += len(text) - text.count(" ")
        owner.link_chars += link_chars
        points = owner.weight * (
            len(text) / CHARS_PER_POINT + sum(map(text.count, ",，、"))
        )
        container = owner.parent if owner.tag in PARAGRAPH_TAGS else owner
        for ancestor_weight in ANCESTOR_WEIGHTS:
            if container:
                container.points += ancestor_weight * points
                container = container.parent
    for element in reversed(elements[1:]):
        if element.wraps_content or element.naming != BOILERPLATE_NAME_WEIGHT:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars


def _is_content_sibling(sibling: _Element, best: _Element, min_score: float) -> bool:
    """Return whether a sibling of the best container is part of the main content."""
    if sibling.is_insert() or sibling.link_density() > MAX_SIBLING_LINK_DENSITY:
        return False
    if best.tag in ("article", "main"):
        # The markup already delimits the article, so only include a headline or a continuation.
        return (
            sibling.tag == "h1"
            or sibling.tag == best.tag
            and sibling.score() >= min_score
        )
    return (
        sibling.tag in PARAGRAPH_TAGS
        or sibling.tag in GROUPING_TAGS
        or sibling.score() >= min_score
    )
