"""The main text of raw web pages.

A page that marks its article is read by its markup: the text blocks of the
article, without the parts that menus, adverts, forms, comments and the like
occupy.  Comments and teasers are often marked as articles too, so the main one is
looked up first; only what holds it is safe from its names.  Pages without such marks are compared with other pages of their host.
The suffixes of all pages of the host, however many, are grouped by their first
words; blocks made up of beginnings that stand in several pages are boilerplate and
go.  A passage that pages quote within a block of their own stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T

REPEATED_WORDS = 6  # shortest word sequence that counts as boilerplate
REPEATED_PAGES = 3  # distinct pages of a host that must hold it

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_DROPPED = frozenset("aside audio button canvas dialog footer form iframe math menu nav noscript object select svg template textarea title video".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Whole names in class, id and role that mark a part as something else than the article.
_PARTS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar masthead footer comment comments disqus replies related recommended share sharing "
    "social newsletter subscribe signup login search popup modal overlay toolbar pagination pager complementary contentinfo".split()
)
#: Words that such names are joined with, as in cookie-banner or comments-area.
_PLACES = frozenset("area bar block body box button buttons container form inner item items link links list panel posts section thread widget wrap wrapper".split())
_REPLIES = frozenset("comment comments disqus replies".split())
_FRAME = frozenset("article footer h1 header main nav".split())  # a form around one of these wraps the page
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S | re.I
)
_ARTICLE = re.compile(r"<(?:article|main|form)\b", re.I)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def _part_names(attributes: str) -> set[str]:
    """Words by which an element's class, id or role says that it is another part than the article."""
    found: set[str] = set()
    for _, value in _MARKS.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = set(re.split("[-_]+", name))
            if words <= _PARTS | _PLACES:
                found |= words & _PARTS
    return found


def _is_other_part(tag: str, attributes: str, in_article: bool, holds_article: bool) -> bool:
    if tag == "form" and holds_article:
        return False
    if tag in _DROPPED or tag == "header" and not in_article:
        return True
    return bool(attributes) and not holds_article and tag not in ("html", "body") and bool(_part_names(attributes))


def _article_holders(html: str) -> set[int]:
    """Where the elements start that are the main article or have it inside, and forms that wrap the page.

    The main articles are those inside the fewest other parts; readers' comments never are.
    """
    if not _ARTICLE.search(html):
        return set()
    holders: dict[int, int] = {}  # start: in how many other parts the best article inside it lies
    wrappers: set[int] = set()
    opened: dict[str, list[tuple[int, bool, bool]]] = {}
    last: dict[int, int] = {}  # the last article inside so many other parts
    parts = replies = 0
    frame = -1

    def close(tag: str, every: bool = False) -> None:
        nonlocal parts, replies
        elements = opened.get(tag)
        while elements:
            start, is_part, is_reply = elements.pop()
            parts, replies = parts - is_part, replies - is_reply
            if inside := [depth for depth, at in last.items() if at >= start]:
                holders[start] = min(inside)
            if tag == "form" and frame > start:
                wrappers.add(start)
            if not every:
                break

    for token in _TOKEN.finditer(html):
        tag = (token[3] or "").lower()
        if not tag or tag in _VOID:
            continue
        if token[2]:
            close(tag)
        if tag in _BLOCKS:  # p and li may end without a closing tag
            for loose in ("p", "li") if token[2] else (tag,) if tag in ("p", "li") else ():
                close(loose, every=True)
        if not token[2]:
            names = _part_names(token[4]) if token[4] and tag not in ("html", "body") else ()
            is_part, is_reply = bool(names) or tag in _DROPPED and tag != "form", not _REPLIES.isdisjoint(names)
            if tag in ("article", "main") and not replies:
                last[parts + is_part] = token.start()
            if tag in _FRAME:
                frame = token.start()
            parts, replies = parts + is_part, replies + is_reply
            opened.setdefault(tag, []).append((token.start(), is_part, is_reply))
    for tag in opened:
        close(tag, every=True)
    best = min(last, default=0)
    return wrappers | {start for start, depth in holders.items() if depth == best}


def text_blocks(html: str) -> tuple[list[str], bool]:
    """Text blocks in page order, and whether they come from a marked article."""
    blocks: list[tuple[str, bool]] = []
    inline: list[str] = []
    skipped, depth, article, marked, at = "", 0, 0, False, 0
    holders = _article_holders(html)

    def close_block() -> None:
        if inline and (text := " ".join(unescape("".join(inline)).split())):
            blocks.append((text, article > 0))
        inline.clear()

    for token in _TOKEN.finditer(html):
        if not skipped and token.start() > at:
            inline.append(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        closes = bool(token[2])
        if skipped:
            if skipped in ("p", "li") and tag in _BLOCKS and (closes or tag == skipped):
                skipped = ""  # these may end without a closing tag
            elif tag == skipped:
                depth += -1 if closes else 1
                if not depth:
                    skipped = ""
                continue
            if skipped:
                continue
        if tag in _BLOCKS:
            close_block()
        elif tag in ("br", "td", "th"):
            inline.append(" ")
        if not closes and tag not in _VOID and _is_other_part(tag, token[4], article > 0, token.start() in holders):
            skipped, depth = tag, 1
        elif tag in ("article", "main"):
            article = max(0, article + (-1 if closes else 1))
            marked = True
    if not skipped:
        inline.append(html[at:])
    close_block()
    kept = [text for text, inside in blocks if inside]
    return (kept, True) if marked and kept else ([text for text, _ in blocks], False)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in T.pieces(batches, "html"):
        found = [text_blocks(html or "") for html in part["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array([b for b, _ in found], pa.list_(pa.string())), pa.array([m for _, m in found])], ["page_id", "url", "blocks", "marked"])


def _beginnings(texts: pa.Array, length: int = REPEATED_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each suffix of at least ``length`` words: its first word, a hash of its first ``length`` words, and its row."""
    *_, hashes, rows = T.words(texts)
    begins = T.window_hashes(hashes, length)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    at = np.flatnonzero(np.arange(len(begins)) + length <= rows[1:][row[: len(begins)]])
    return at, begins[at].view(np.int64), row[at]


def _page_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's different beginnings."""
    for part in T.pieces(batches, "text"):
        _, begins, row = _beginnings(part["text"])
        order = np.lexsort((begins, row))
        begins, row = begins[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (begins[1:] != begins[:-1]) | (row[1:] != row[:-1])
        yield pa.RecordBatch.from_arrays([part["row"], part["host"], T.lists(begins[new], np.bincount(row[new], minlength=part.num_rows), pa.int64())], ["row", "host", "begins"])


def _without_boilerplate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages without the blocks that repeated sequences cover."""
    for part in T.pieces(batches, "text"):
        at, begins, row = _beginnings(part["text"])
        cuts, texts = np.searchsorted(row, np.arange(part.num_rows + 1)), []
        for i, blocks in enumerate(part["blocks"].to_pylist()):
            words = [block.split(" ") for block in blocks]
            if part["repeated"][i].is_valid:
                a, b = cuts[i], cuts[i + 1]
                found = at[a:b][np.isin(begins[a:b], part["repeated"][i].values.to_numpy())] - at[a]
                total = sum(map(len, words))
                gone = np.cumsum(np.bincount(found, minlength=total + 1) - np.bincount(found + REPEATED_WORDS, minlength=total + 1)) > 0
                ends = np.cumsum([len(block) for block in words])
                words = [block for block, end in zip(words, ends) if not gone[end - len(block) : end].all()]
            texts.append([" ".join(block) for block in words if block])
        yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.list_(pa.string()))], ["page_id", "url", "blocks"])


def page_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id, url, text`` for every page: blocks in page order with an empty line between them.

    Null html counts as empty and gives an empty text; pages without a url are
    treated as one host; repeated rows are pages of their own.
    """
    kind = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    parsed = rows.mapInArrow(_extract, f"page_id {kind}, url string, blocks array<string>, marked boolean")
    parsed = T.written(parsed.withColumn("row", F.monotonically_increasing_id()), "page-blocks")
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]*)", 1), F.lit(""))
    unmarked = parsed.where(~F.col("marked")).select("row", "page_id", "url", "blocks", host.alias("host"), F.concat_ws("\n", "blocks").alias("text"))
    suffixes = unmarked.select("row", "host", "text").mapInArrow(_page_suffixes, "row bigint, host string, begins array<bigint>").select("row", "host", F.explode("begins").alias("begin"))
    # a page has each beginning once, so rows are pages; tasks count their own before the suffixes are dealt out
    common = suffixes.groupBy("host", "begin").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= REPEATED_PAGES)
    repeated = suffixes.join(common, ["host", "begin"]).groupBy("row").agg(F.collect_list("begin").alias("repeated"))
    unique = unmarked.join(repeated, "row", "left").select("page_id", "url", "blocks", "text", "repeated").mapInArrow(
        _without_boilerplate, f"page_id {kind}, url string, blocks array<string>"
    )
    return parsed.where("marked").select("page_id", "url", "blocks").unionByName(unique).select("page_id", "url", F.concat_ws("\n\n", "blocks").alias("text"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, and its length."""
    found = page_main_text(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
