"""Main text of web pages, by removal of what a site repeats.

Every container element of a page is hashed with all it holds. Containers that occur on many
different pages of one host are its template (menus, notices, share bars) and are deleted
wherever they stand. Of what remains, elements whose tag or whole class name tells their purpose are left
out too, which covers hosts with few pages and parts that differ from page to page. If the articles that a
page marks hold a fair share of the rest, only their text counts; a lone teaser does not.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.storage import stored

RESULT = "page_id long, url string, text string, n_chars long, n_template_parts long"
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.DOTALL
)
PURPOSE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
RAW = frozenset("script style title textarea noscript template iframe svg object select".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var math mi mo mn ms mtext mrow msup msub mfrac msqrt".split())
CONTAINERS = frozenset("div ul ol dl section aside nav header footer table form figure".split())
CHROME_TAGS = frozenset("nav footer aside button dialog menu".split())
PROSE_TAGS = frozenset("article main h1 h2 p".split())
MAIN_TAGS = frozenset(["article", "main"])
CHROME_NAMES = "|".join(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar""".split()
)
# A whole class name or id: one of these names or several, perhaps with a place before and a kind of part behind. Others,
# such as has-sidebar or text-widget, may hold the text itself; what a site repeats in them is found by counting.
CHROME_NAME = re.compile(
    rf"(?:(?:site|main|top|bottom|primary|secondary)[_-]+)?(?:{CHROME_NAMES})(?:[_-]+(?:{CHROME_NAMES}))*"
    r"(?:[_-]+(?:bar|box|buttons|icons|links|list|slot|unit|\d+(?:x\d+)?))?"
)

# Containers of reader comments, whatever stands in them, and inline elements that are no part of their sentence.
COMMENTS = re.compile(r"(?:div-)?comments?(?:[_-](?:area|body|container|content|form|list|section|thread|wrapper|\d+))?|disqus_thread")
INLINE_CHROME = re.compile(r"ads?|adverts?|advertisement|promo|promoted|sponsor|sponsored|share|sharing")
# Smallest share of a page's text at which articles count as its main text, and forms as wrappers of the page.
LEAST_ARTICLE, LEAST_WRAPPER = 0.3, 0.5


@dataclass
class Element:
    tag: str
    start: int
    chrome: bool
    named: bool = False
    holds_main: bool = False
    comments: bool = False
    holds_prose: bool = False
    blocks: list[int] = field(default_factory=list)


@dataclass
class Block:
    """A line of text: whether it stands in page furniture and whether in an article."""

    text: str
    chrome: bool
    main: bool


def named_like(pattern: re.Pattern, attributes: str) -> bool:
    return bool(attributes) and any(
        pattern.fullmatch(name) for m in PURPOSE.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()
    )


def hash_of(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def chosen_text(blocks: list[Block], deleted: set[int] = frozenset()) -> list[str]:
    """The main text's blocks once the site's template is deleted."""
    left = [b for k, b in enumerate(blocks) if k not in deleted and not b.chrome]
    in_articles = [b for b in left if b.main]
    if sum(len(b.text) for b in in_articles) >= LEAST_ARTICLE * sum(len(b.text) for b in left):
        left = in_articles or left
    return [b.text for b in left]


def read_page(page: str | None) -> tuple[list[Block], list[tuple[int, list[int]]]]:
    """Blocks of a page, and its containers as (hash, numbers of their blocks)."""
    page = page or ""
    blocks: list[Block] = []
    forms: list[Element] = []
    containers: list[tuple[int, list[int]]] = []
    stack: list[Element] = []
    buffer: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(buffer)).split()) if buffer else ""
        buffer.clear()
        if text:
            for element in stack:
                element.blocks.append(len(blocks))
            blocks.append(Block(text, any(e.chrome for e in stack), any(e.tag in MAIN_TAGS for e in stack)))

    def close(depth: int, end: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            if element.tag in CONTAINERS and element.blocks and not element.holds_main:
                containers.append((hash_of(page[element.start : end]), element.blocks))
            if element.tag == "form":
                forms.append(element)

    at = 0
    while found := MARKUP.search(page, at):
        if found.start() > at:
            buffer.append(page[at : found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag in RAW and not found[1]:
            if not found[3].endswith("/"):
                over = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = over.end() if over else len(page)
        elif tag in EMPTY:
            if tag == "hr":
                end_block()
            buffer.append(" ")
        elif tag in INLINE and not (stack and stack[-1].tag == tag) and (found[1] or not named_like(INLINE_CHROME, found[3])):
            continue
        elif found[1]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].tag == tag), None)
            if tag not in INLINE:
                end_block()
            elif depth is not None:
                end_block()
            if depth is not None:
                close(depth, at)
        else:
            end_block()
            if stack and stack[-1].tag == "p" or stack and tag in ("li", "td", "th", "tr", "dt", "dd", "option") and stack[-1].tag == tag:
                close(len(stack) - 1, found.start())
            in_main = any(e.tag in MAIN_TAGS for e in stack)
            if tag in MAIN_TAGS or tag == "h1":
                for element in stack:
                    element.holds_main = True
                    element.chrome = element.chrome and (element.comments or not (element.named and tag in MAIN_TAGS))
            if tag in PROSE_TAGS:
                for element in stack:
                    element.holds_prose = True
            comments = tag not in ("html", "body") and named_like(COMMENTS, found[3])
            named = comments or tag not in MAIN_TAGS and tag not in ("html", "body") and named_like(INLINE_CHROME if tag in INLINE else CHROME_NAME, found[3])
            stack.append(Element(tag, found.start(), named or tag in CHROME_TAGS or tag == "header" and not in_main, named, comments=comments))
    buffer.append(page[at:])
    end_block()
    close(0, len(page))
    # Some sites wrap the whole page in a form; any other form is furniture.
    total = sum(len(b.text) for b in blocks)
    for form in forms:
        if not (form.holds_prose and sum(len(blocks[k].text) for k in form.blocks) > LEAST_WRAPPER * total):
            for k in form.blocks:
                blocks[k].chrome = True
    return blocks, containers


def with_keys(pages: DataFrame) -> DataFrame:
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    return pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), F.xxhash64(host).alias("host")
    ).withColumn("page_key", F.xxhash64("host", "html"))


def template_parts(pages: DataFrame, least_pages: int) -> DataFrame:
    """Per page key, the hashes of its containers that stand on ``least_pages`` or more pages of the host.

    Pages with the same main text count once, so copies of an article do not make it a template.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, key, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                blocks, containers = read_page(page.as_py())
                main = hash_of("\n".join(chosen_text(blocks)))
                rows += [(host, key, part, main) for part in {h for h, _ in containers}]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)], names=["host", "page_key", "part", "main"]
            )

    parts = stored(pages.select("host", "page_key", "html").mapInArrow(run, "host long, page_key long, part long, main long"), "page-parts")
    many = parts.select("host", "part", "main").distinct().groupBy("host", "part").count().filter(F.col("count") >= least_pages)
    return parts.join(many.select("host", "part"), ["host", "part"]).groupBy("page_key").agg(F.collect_set("part").alias("template"))


def main_text(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """Main text of every page (columns ``page_id``, ``url``, ``html``), one line per block.

    Character references are decoded and white space within a block becomes one space. A null or
    empty page has an empty text, a null ``url`` counts as one nameless host. Repeated rows give
    repeated results, an empty table an empty one; other columns are not read.
    """
    keyed = with_keys(pages)
    template = stored(template_parts(keyed, least_pages), "templates").withColumnRenamed("page_key", "template_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gone = [], []
            for page, parts in zip(batch.column(2), batch.column(3).to_pylist()):
                blocks, containers = read_page(page.as_py())
                repeated = [at for part, at in containers if part in set(parts or ())]
                deleted = {k for at in repeated for k in at}
                texts.append("\n".join(chosen_text(blocks, deleted)))
                gone.append(len(repeated))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64()),
                 pa.array(gone, pa.int64())], names=[c.split()[0] for c in RESULT.split(", ")],
            )

    return (
        keyed.join(template, F.col("page_key") == F.col("template_key"), "left")
        .select("page_id", "url", "html", "template").mapInArrow(run, RESULT)
    )
