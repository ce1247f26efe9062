"""Main text of web pages: a style tree per site tells template from content, and each page loses its template."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import small_batches
from tidepool.session import read_table, written

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose text a browser doesn't show, and controls.
UNSEEN = set("head script style noscript template button select option textarea input iframe object svg canvas".split())
HEAD_PARTS = set("title meta link base script style noscript template".split())
#: Elements and words of a class, id or role for menus, side matter, adverts and reader comments. Their text often differs from page to page.
SIDE = set("nav footer aside dialog menu".split())
FOREIGN = set(
    "ad ads advert advertisement breadcrumb breadcrumbs comment comments nav navbar navigation newsletter promo related share sharing social "
    "sponsor sponsored subscribe complementary contentinfo".split()
)
#: Words for a site's furniture, which also name layouts and parts of articles.
FURNITURE = set("banner consent cookie cookies footer masthead menu modal notice popup sidebar toolbar widget search".split())
#: A name such as has-sidebar tells what a layout has, not what it is.
STATES = set("has with no without hide show".split())
LANDMARKS = {"article", "main"}
#: Elements that are judged together with the one they stand in, the second set only without a class.
FLOW = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption thead tbody tfoot tr".split())
GRIDS = set("ul ol dl table td th figure".split())
NAME_PARTS = re.compile(r"[a-z]+")
#: What an element's name says: nothing, furniture if the site repeats it, side matter unless it is most of the page, or side matter.
PLAIN, JUDGED, MINOR, ASIDE = range(4)


def last_words(names: str) -> set[str]:
    """The last word of each name, which tells what the element is: ``comments`` of post-comments, ``work`` of related-work."""
    parts = [NAME_PARTS.findall(name) for name in names.lower().split()]
    return {words[-1] for words in parts if words and words[0] not in STATES}


def element_kind(tag: str, names: dict[str, str], in_article: bool) -> int:
    """What tag, class, id and role say about an element. In an article, ids are anchors made from headings and say nothing."""
    if tag in SIDE or (tag == "header" and not in_article):
        return ASIDE
    if tag == "form":
        return MINOR
    if tag in FLOW or tag in LANDMARKS or tag in ("html", "body"):
        return PLAIN
    words = last_words(" ".join(v for n, v in names.items() if n != "id" or not in_article))
    if words & FOREIGN:
        return ASIDE
    return (JUDGED if in_article else MINOR) if words & FURNITURE else PLAIN


class Element(NamedTuple):
    """An element that was opened: the place of the one around it, its branch of the style tree, and what it is."""

    parent: int
    branch: str
    kind: int
    landmark: bool
    unseen: bool


class Blocks(HTMLParser):
    """A page's elements, and its visible text blocks in order: ``(element, style, text)``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0, "", PLAIN, False, False)]
        self.open = [("", 0)]
        self.texts: list[str] = []
        self.style: list[str] = []
        self.found: list[tuple[int, str, str]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.texts).split())
        here = self.open[-1][1]
        if text and not self.elements[here].unseen:
            self.found.append((here, ",".join(self.style), text))
        self.texts, self.style = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in HEAD_PARTS:
            self.flush()
            self.open.pop()
        if tag in INLINE and tag not in UNSEEN:
            self.style.append(tag)
            return
        self.flush()
        if tag in VOID:
            return
        while self.open[-1][0] == "p" or (tag == self.open[-1][0] and tag in ("li", "dd", "dt", "tr", "td", "option")):
            self.open.pop()
        parent = self.open[-1][1]
        around = self.elements[parent]
        names = {n: v or "" for n, v in attrs if n in ("class", "id", "role")}
        landmark = around.landmark or tag in LANDMARKS or names.get("role") == "main"
        joined = tag in FLOW or (tag in GRIDS and not names.get("class"))
        branch = around.branch if joined else f"{around.branch}/{tag}.{names.get('class', '')}"
        self.open.append((tag, len(self.elements)))
        self.elements.append(Element(parent, branch, element_kind(tag, names, landmark), landmark, around.unseen or tag in UNSEEN))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE and tag not in UNSEEN:
            return
        self.flush()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                return

    def parse_html_declaration(self, i: int) -> int:
        """Marked sections mean nothing in HTML and are skipped like comments, as browsers do."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def handle_data(self, data: str) -> None:
        self.texts.append(data)


def read_page(html: str | None) -> Blocks:
    """The parsed page."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    return page


def text_sizes(page: Blocks, blocks: list[tuple[int, str, str]]) -> list[int]:
    """Characters of ``blocks`` in each element, those of inner elements included."""
    sizes = [0] * len(page.elements)
    for k, _, text in blocks:
        sizes[k] += len(text)
    for k in range(len(sizes) - 1, 0, -1):
        sizes[page.elements[k].parent] += sizes[k]
    return sizes


def story_blocks(page: Blocks) -> tuple[list[tuple[int, str, str]], bool]:
    """The blocks outside side matter, and whether they are those of a marked article.

    A marked article counts when it holds half of that text at least; teasers
    beside a story don't. Without one, side matter that holds most of the
    page's text, or the largest article along with it, is no side matter.
    """
    elements, sizes = page.elements, text_sizes(page, page.found)
    outer = [k for k, e in enumerate(elements) if e.landmark and not elements[e.parent].landmark]
    large = {k for k, size in enumerate(sizes) if 2 * size > sizes[0]}
    spared = {k for k in large if elements[k].kind == MINOR}
    for last in (False, True):
        aside = [False] * len(elements)
        for k, e in enumerate(elements):
            aside[k] = aside[e.parent] or (e.kind >= MINOR and k not in spared)
        blocks = [b for b in page.found if not aside[b[0]]]
        left = text_sizes(page, blocks)
        if left[0] and 2 * max((left[k] for k in outer), default=0) >= left[0]:
            return [b for b in blocks if elements[b[0]].landmark], True
        if last:
            break
        around, k = set(), max(outer, key=sizes.__getitem__, default=0)
        while k:
            k = elements[k].parent
            around |= {k} if elements[k].kind >= MINOR else set()
        spared |= around if around & large else large
    return blocks, False


def branch_key(path: str) -> int:
    return xxhash.xxh64_intdigest(path) >> 1


def branch_features(pages: DataFrame) -> DataFrame:
    """``host, branch, kind, feature, n``: a site's different pages on which a branch has a presentation style (0) or a text (1).

    Kind 2 has the number of the site's pages. Identical pages count once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            seen = set()
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                page, digest = read_page(html), branch_key(html)
                seen.add((host, 0, 2, 0, digest))
                for k, style, text in page.found:
                    branch = branch_key(page.elements[k].branch)
                    seen |= {(host, branch, 0, branch_key(style), digest), (host, branch, 1, branch_key(text), digest)}
            columns = zip(*seen, strict=True) if seen else [[]] * 5
            types = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["host", "branch", "kind", "feature", "page"]
            )

    rows = pages.select("host", "html").mapInArrow(count, "host string, branch long, kind int, feature long, page long")
    return rows.distinct().groupBy("host", "branch", "kind", "feature").agg(F.count("*").alias("n"))


def branch_importance(pages: DataFrame, content_share: float = 0.9) -> DataFrame:
    """``host, importance``: per site a map from branch to its importance between 0 and 1.

    A text that all of a site's pages share has full entropy and tells nothing; a
    text of one page has none and is content. A branch that looks different from
    page to page is likelier to be content, too. Entropy is measured against the
    site's pages and one more, so that two or three pages prove little.
    """

    def entropy(kind: int):
        n = F.when(F.col("kind") == kind, F.col("n"))
        return F.sum(n * F.ln("n")) / F.sum(n)

    sums = branch_features(pages).groupBy("host", "branch").agg(
        F.max(F.when(F.col("kind") == 2, F.col("n"))).alias("pages"), entropy(1).alias("shared"), entropy(0).alias("alike")
    )
    sites = sums.groupBy("host").agg(
        F.max("pages").alias("pages"), F.collect_list(F.when(F.col("pages").isNull(), F.struct("branch", "shared", "alike"))).alias("branches")
    )
    spread = F.ln(F.col("pages") + 1)

    def entry(b):
        return F.struct(b.branch, (content_share * (1 - b.shared / spread) + (1 - content_share) * (1 - b.alike / spread)).alias("importance"))

    return sites.select("host", F.map_from_entries(F.transform("branches", entry)).alias("importance"))


def main_text(html: str | None, importance: dict[int, float] | None, least: float = 0.3) -> str:
    """A page's text without side matter and without what its site repeats.

    Branches go when their importance is below ``least`` of that of the branch
    with the most content. In a marked article only those named like a site's
    furniture are judged; recurring headings, lists and table cells stay.
    """
    page = read_page(html)
    blocks, marked = story_blocks(page)
    known = importance or {}
    judged = [not marked] * len(page.elements)
    for k, e in enumerate(page.elements):
        judged[k] = judged[e.parent] or e.kind == JUDGED
    values = [known.get(branch_key(page.elements[k].branch), 1.0) for k, _, _ in blocks]
    content: Counter = Counter()
    for (k, _, text), value in zip(blocks, values, strict=True):
        content[page.elements[k].branch, value] += len(text) * value
    bar = least * max(content, key=lambda b: (content[b], b))[1] if content else 0
    return " ".join(text for (k, _, text), value in zip(blocks, values, strict=True) if not judged[k] or value >= bar)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    The text is that of the marked article if it is most of the page's story, or
    else of the body without the site's repeated branches; menus, forms, adverts,
    notices and reader comments are left out.
    White space in a block becomes one space, and blocks are joined by one. A
    null or empty page gives an empty text; pages without a URL form one site.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^[A-Za-z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1), F.lit("")))
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    )
    sites = written(branch_importance(rows), "site-branches")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = []
            for html, entries in zip(batch.column("html").to_pylist(), batch.column("importance").to_pylist(), strict=True):
                texts.append(main_text(html, dict(entries or ())))
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    joined = rows.join(sites, "host", "left").select("page_id", "url", "html", "importance")
    page_type = rows.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"page_id {page_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
