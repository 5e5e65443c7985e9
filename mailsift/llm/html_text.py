"""Main text of web pages from a stream of parser events.

The standard library's parser turns a page into lines, one per block element,
each with its text and the number of tags in it.  Their text-to-tag ratios are
smoothed with a Gaussian, and lines above one standard deviation form the
content clusters.  The article element that holds most of the clusters' text
is the content region, together with the articles beside it, then ``main``; without either, it is the innermost
element that holds all clusters and all other lines of prose.  All lines of the
region count, whatever their ratio, except those in page furniture.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead
tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that may stand in a page's head; anything else ends it, as </head> can be left out.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
FURNITURE = frozenset("""aside button canvas datalist dialog footer form head iframe menu nav noscript object script
select style svg template textarea title""".split())
# Class, id and role values name page furniture by their first word.
FURNITURE_WORD = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|complementary|contentinfo|cookies?|consent|footer|header|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|notification|popup|promo|promoted|recommended|related|search|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget|(?P<readers>comments?|disqus|replies)", re.IGNORECASE)
# In an article, such a value must have no other words than these beside it: a share price isn't furniture.
CONTAINER_WORD = re.compile(r"area|bar|block|body|box|buttons?|container|content|form|inner|items?|links?|list|section|text|"
                            r"thread|wrap|wrapper|\d+", re.IGNORECASE)
# Start tags that end an open element whose end tag may be left out: which ones they end, and how far up to look.
_LISTS, _TABLE = frozenset(["ul", "ol", "menu"]), frozenset(["table"])
ENDED_BY = {"li": (frozenset(["li"]), _LISTS), "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
            "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])), "td": (frozenset(["td", "th"]), _TABLE | {"tr"}),
            "th": (frozenset(["td", "th"]), _TABLE | {"tr"}), "tr": (frozenset(["tr"]), _TABLE),
            "tbody": (frozenset(["thead", "tbody"]), _TABLE), "tfoot": (frozenset(["thead", "tbody"]), _TABLE)}
_PARAGRAPH = (frozenset(["p"]), frozenset(["td", "th", "table", "button", "object"]))

SMOOTHING = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
SMOOTHING /= SMOOTHING.sum()
# A line with so many characters a tag is prose, even where longer lines raise the bar for clusters.
PROSE_RATIO = 25

PAGE_SCHEMA = "page_id long, url string, text string, n_chars long"


class PageLines(HTMLParser):
    """Collects lines as ``(text, tags, around)``; around are the block elements that hold a line, outermost first."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple]] = []
        self.open: list[tuple[str, bool]] = []
        self.hidden = 0
        self.around: list[tuple[str, int]] = []
        self.regions = 0
        self.count = self.tags = 0
        self.parts: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, max(1, self.tags), tuple(self.around)))
        self.parts, self.tags = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_element("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.close_element("head")
        elif tag not in HEAD_PARTS:
            self.end_head()
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.end_open(*_PARAGRAPH)
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in ENDED_BY:
            self.end_open(*ENDED_BY[tag])
        if tag in VOID:
            return
        furniture = self._is_furniture(tag, attrs)
        self.open.append((tag, furniture))
        self.hidden += furniture
        self.regions += tag in ("article", "main")
        if tag in BLOCKS:
            self.count += 1
            self.around.append((tag, self.count))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        self.close_element(tag)

    def end_open(self, ended: frozenset[str], within: frozenset[str]) -> None:
        """Close the innermost open element of ``ended``, unless one of ``within`` holds the present place inside it."""
        for name, _ in reversed(self.open):
            if name in ended:
                self.close_element(name)
            if name in ended or name in within:
                break

    def close_element(self, tag: str) -> None:
        if any(name == tag for name, _ in self.open):
            while True:
                name, furniture = self.open.pop()
                if name in BLOCKS:
                    self.end_line()
                    self.around.pop()
                self.hidden -= furniture
                self.regions -= name in ("article", "main")
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)

    def _is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in FURNITURE or (tag == "header" and not self.regions):
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        values = dict(attrs)
        return (tag != "article" and ("hidden" in values or values.get("aria-hidden") == "true"
                                      or "display:none" in (values.get("style") or "").replace(" ", "").lower())
                or (tag in BLOCKS or tag in ("td", "th"))
                and any(self._names_furniture(name, key, tag) for key in ("class", "id", "role")
                        for name in (values.get(key) or "").split()))

    def _names_furniture(self, name: str, key: str, tag: str) -> bool:
        """Ids of headings and in articles are anchors made from their text, and an article's header is its own."""
        first, *others = re.split("[-_]+", name)
        found = FURNITURE_WORD.fullmatch(first)
        if not found or (key == "id" and tag in HEADINGS) or (tag == "article" and not found["readers"]):
            return False
        if not self.regions and tag != "article":
            return True
        return ((bool(found["readers"]) or key != "id") and first.lower() != "header"
                and all(FURNITURE_WORD.fullmatch(word) or CONTAINER_WORD.fullmatch(word) for word in others))


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    reader = PageLines()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    lines = reader.lines
    if not lines:
        return ""
    ratios = np.array([len(text) / tags for text, tags, _ in lines])
    smooth = np.convolve(np.pad(ratios, 2, mode="edge"), SMOOTHING, "valid")
    content = smooth >= min(smooth.std(), smooth.max())
    mass: dict[tuple[str, int], int] = {}
    for (text, _, around), inside in zip(lines, content, strict=True):
        for element in around:
            mass[element] = mass.get(element, 0) + len(text) * (1 if inside else 0)
    for kind in ("article", "main"):
        own = {region: size for region, size in mass.items() if region[0] == kind}
        if own:
            best = min(own, key=lambda region: (-own[region], region[1]))
            above = next(around[:around.index(best)] for _, _, around in lines if best in around)
            return "\n".join(text for text, _, around in lines
                             if around[:len(above)] == above and around[len(above):] and around[len(above)][0] == kind)
    shared = set.intersection(*[set(lines[i][2]) for i in np.flatnonzero(content | (ratios >= PROSE_RATIO))])
    return "\n".join(text for text, _, around in lines if shared.issubset(around))


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, from the whole ``html``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks.  A null or empty page, or
    one without article text, gives an empty text.  Repeated rows are
    extracted each; other columns are ignored.
    """
    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(_extract, PAGE_SCHEMA))
