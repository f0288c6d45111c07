"""The article of a web page, without the menus, notices and forms around it.

A streaming parser turns the page into blocks, each with its text and the number
of its tags.  The ratio of text to tags is smoothed over neighbouring blocks, and
blocks above a threshold show where the article is: inside the article and main
elements that hold some of them or, in a page without such elements, inside
the smallest element that holds all of them.  Short paragraphs, lists and headings
in that region belong to the article too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.tables import read

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr br".split()
)
#: Elements that never hold an article's text.
ASIDE = frozenset(
    "head title nav footer aside form script style noscript template button select textarea iframe svg object"
    " dialog menu".split()
)
_ASIDE_WORD = (
    r"(?:ad|ads|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus"
    r"|footer|menu|modal|nav[a-z]*|newsletter|notices?|popup|promo[a-z]*|related|search|share|sharing|sidebar|social"
    r"|sponsor[a-z]*|subscribe|toolbar|widget)"
)
#: Whole names in the class, id or role of such elements: "cookie-notice" and "site-footer", but not "has-sidebar".
ASIDE_NAMES = re.compile(
    rf"(?<!\S)(?:(?:site|page|post|entry|article|main|top|bottom|global)[_-]+)?{_ASIDE_WORD}(?:[_-]+(?:{_ASIDE_WORD}"
    r"|area|bar|block|box|buttons?|container|form|inner|items?|links?|lists?|posts?|section|text|wrap|wrapper|\d+))*(?!\S)",
    re.IGNORECASE,
)
REGIONS = frozenset(["article", "main"])
#: Characters without a tag between them that tell a text inside a form from the form's labels.
RUNNING_TEXT = 80
#: Elements that are parts of an article and never its whole.
PARTS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup header ul ol li dl dt dd blockquote pre figure figcaption details summary address"
    " table caption thead tbody tfoot tr th".split()
)

#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: What an open paragraph is looked for within.
AROUND_PARAGRAPH = ENDS_PARAGRAPH - {"p"} | frozenset("body button caption html object td template th".split())
_ROW_ENDS = frozenset("td th tr caption colgroup".split())
#: Elements that the start of another one ends, and those that keep it from reaching further out.
ENDS_SIBLING = {
    **dict.fromkeys(["td", "th"], (frozenset("td th caption colgroup".split()), frozenset(["tr", "table"]))),
    "tr": (_ROW_ENDS, frozenset(["table"])),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (_ROW_ENDS | {"thead", "tbody", "tfoot"}, frozenset(["table"]))),
    "li": (frozenset(["li"]), AROUND_PARAGRAPH - {"li", "address", "div"}),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd"]), AROUND_PARAGRAPH - {"dt", "dd", "address", "div"})),
}
#: Elements that a page's head may hold; any other ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())


class TextBlock(NamedTuple):
    """Text between two block boundaries; ``region`` numbers its outermost article or main element, 0 if none."""

    text: str
    tags: int
    region: int


class _Open(NamedTuple):
    """An open element; ``number`` counts the elements of the page and ``first`` the blocks before it.

    ``form`` is the number of the form that alone makes it left out, else 0.
    """

    tag: str
    out: bool
    form: int
    region: int
    named: bool
    number: int
    first: int


class _Blocks(HTMLParser):
    """Collects the blocks of a page that lie outside of menus, notices and the like.

    Elements whose numbers are in ``spared`` are not left out for their names or as forms.
    """

    def __init__(self, spared: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.spared = spared
        self.open: list[_Open] = []
        self.found: list[TextBlock] = []
        self.spans: list[tuple[int, int]] = []  # first block and end of each element that can be an article
        self.holders: set[int] = set()  # forms and elements left out for their names that hold an article or main element
        self.in_forms: Counter[int] = Counter()  # characters of running text in each form
        self.articles = False  # whether an article element is not left out
        self.parts: list[str] = []
        self.tags = self.regions = self.elements = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            region = self.open[-1].region if self.open else 0
            self.found.append(TextBlock(text, self.tags, region))
            self.tags = 0
        self.parts = []

    def end_elements(self, start: int) -> None:
        """Closes the open elements from a place on."""
        for x in self.open[start:]:
            if x.tag not in INLINE and x.tag not in PARTS and x.first < len(self.found):
                self.spans.append((x.first, len(self.found)))
        del self.open[start:]

    def end_innermost(self, tags: frozenset[str], within: frozenset[str]) -> bool:
        """Closes the innermost open element of some tags unless one of ``within`` lies further in."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in tags:
                self.end_elements(i)
                return True
            if self.open[i].tag in within:
                break
        return False

    def end_implied(self, tag: str) -> None:
        """Closes elements that may lack an end tag and cannot hold the one that starts."""
        if tag in ENDS_SIBLING:
            while self.end_innermost(*ENDS_SIBLING[tag]):
                pass
        if tag in ENDS_PARAGRAPH:
            self.end_innermost(frozenset(["p"]), AROUND_PARAGRAPH)
        if self.open and self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.end_elements(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        self.elements += 1
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        self.end_implied(tag)
        if tag in VOID:
            return
        if tag == "body":
            self.open = [x for x in self.open if x.tag != "head"]
        out, form, region = (self.open[-1].out, self.open[-1].form, self.open[-1].region) if self.open else (False, 0, 0)
        named, is_form = False, tag == "form" and self.elements not in self.spared
        if tag not in REGIONS and tag not in ("html", "body") and self.elements not in self.spared:
            named = bool(ASIDE_NAMES.search(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))))
        if (not out or form) and tag not in ("html", "body"):
            hidden = any(k == "hidden" for k, _ in attrs)
            if (tag in ASIDE and tag != "form") or hidden or (tag == "header" and not region) or named:
                out, form = True, 0
            elif is_form and not out:
                out, form = True, self.elements
        if tag in REGIONS:
            if out:
                self.holders.update(x.number for x in self.open if x.named or x.form == x.number)
            elif tag == "article":
                self.articles = True
            if not region and not out:
                self.regions += 1
                region = self.regions
        self.open.append(_Open(tag, out, form, region, named, self.elements, len(self.found)))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self.end_elements(i)
                break
            if tag in INLINE and self.open[i].tag not in INLINE:
                break  # a stray end of an inline element closes no block

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].tag == "head" and data.strip():
            self.end_elements(len(self.open) - 1)
        if not (self.open and self.open[-1].out):
            self.parts.append(data)
        elif self.open[-1].form and len(data.strip()) >= RUNNING_TEXT:
            self.in_forms[self.open[-1].form] += len(data)


def _parsed(html: str, spared: frozenset[int] = frozenset()) -> _Blocks:
    parser = _Blocks(spared)
    parser.feed(html)
    parser.close()
    parser.end_block()
    parser.end_elements(0)
    return parser


def page_blocks(html: str) -> tuple[list[TextBlock], list[tuple[int, int]]]:
    """Blocks of a page in order, and the first block and end of each element that can be an article.

    An element named like a notice or menu is kept if it holds an article or main
    element and the page has no article elsewhere.  Beside an article, such elements
    are comments and teasers.  The same holds for forms, and a form with more running
    text than there is text outside of it is kept too: it is wrapped around the page.
    """
    page = _parsed(html)
    spared = set() if page.articles else page.holders
    outside = sum(len(b.text) for b in page.found)
    spared |= {form for form, chars in page.in_forms.items() if chars > outside}
    if spared:
        page = _parsed(html, frozenset(spared))
    return page.found, page.spans


def smoothed(values: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Values averaged with their neighbours under a Gaussian window that ends at the edges."""
    reach = int(3 * width)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    inside = np.convolve(np.ones(len(values)), weights)[reach : reach + len(values)]
    return np.convolve(values, weights)[reach : reach + len(values)] / inside


def main_text(html: str) -> str:
    """The article's blocks, one on each line; empty if the page has none."""
    blocks, spans = page_blocks(html)
    if not blocks:
        return ""
    ratio = smoothed(np.array([len(b.text) / (b.tags + 1) for b in blocks]))
    dense = np.flatnonzero(ratio >= min(ratio.std(), ratio.max()))
    regions = {blocks[i].region for i in dense} - {0}
    if regions:
        return "\n".join(b.text for b in blocks if b.region in regions)
    around = [x for x in spans if x[0] <= dense[0] and dense[-1] < x[1]]
    first, end = min(around, key=lambda x: x[1] - x[0], default=(0, len(blocks)))
    return "\n".join(b.text for b in blocks[first:end])


def with_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: (page_id, url, text).

    ``pages`` has page_id, url and html.  A null or empty page has an empty text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py() or "") for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"]
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, with its length in characters."""
    return with_main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
