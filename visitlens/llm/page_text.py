"""The main text of web pages, by markup and by comparison with the nearest page of the same site.

A page is cut into lines of text, one for each block of its markup.  Pages of
a host are ordered by their URL path, and each is compared with the nearer of
its two neighbours: lines that the longest common subsequence aligns belong to
the site's template.  Markup overrules that comparison where it is explicit:
menus, footers, forms, adverts and the like never are text, even if their words
change from page to page, and lines inside an ``article`` or ``main``
element always are, even if another page repeats them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.order import placed
from visitlens.session import new_run_dir

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^>\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I)

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody tfoot thead tr ul".split())
"""Elements that start and end a line."""

SPACES = frozenset(("br", "td", "th", "caption", "img", "input"))
"""Elements that part words within a line."""

FURNITURE = frozenset("nav footer aside form button select dialog menu search head object audio video canvas svg".split())
"""Elements that never hold main text."""

ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())

MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related respond share sharing "
    "sidebar sidebars social sponsor sponsored subscribe subscription toolbar widget widgets".split())
"""Words in a class or id that mark a block as furniture."""

ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

OUTSIDE, INSIDE, DROPPED = 0, 1, 2
"""What markup says about a line: nothing, that it is in the article, or that it is furniture."""

KEY = ("page_id", "version")
"""Tells rows apart; the version is a hash of URL and page."""


def is_furniture(name: str, rest: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main", "article") and not re.search("comment", rest, re.I) or "=" not in rest:
        return False
    for key, *values in ATTRIBUTE.findall(rest):
        value = "".join(values).lower()
        if value in ROLES if key.lower() == "role" else any(MARKS.intersection(re.split("[^a-z]+", word)) for word in value.split()
                                                            if not re.match("(has|no|with|without)[-_]", word)):
            return True
    return False


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """The lines of a page, white space collapsed, and what markup says about each."""
    lines, marks, line, held = [], [], [], []
    articles, skipped, depth, at = 0, "", 0, 0

    def finish() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            lines.append(text)
            marks.append(DROPPED if skipped else INSIDE if articles else OUTSIDE)

    for token in TOKEN.finditer(html):
        line.append(html[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name in BLOCKS:
            finish()
        elif name in SPACES:
            line.append(" ")
        if not name or name in VOID or token["rest"].endswith("/") and name == "svg":
            continue
        ended = skipped == "p" and name in BLOCKS or skipped in ("li", "dt", "dd") and (name == skipped or token["end"] and name in ("ul", "ol", "dl"))
        if skipped and not ended:
            depth += (name == skipped) * (-1 if token["end"] else 1)
        if skipped and (ended or depth == 0):
            finish()
            line, held, skipped = held, [], ""
            if not ended or name in ("p", "li", "dt", "dd") and token["end"]:
                continue
        if skipped:
            continue
        if token["end"]:
            articles -= name in ("article", "main") and articles > 0
        elif is_furniture(name, token["rest"], articles > 0):
            line, held, skipped, depth = [], line, name, 1
        else:
            articles += name in ("article", "main")
    line.append(html[at:])
    finish()
    return lines, marks


def _columns(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Bit rows of the table of common-subsequence lengths: bit j of row i is 0 where b[j] adds one."""
    places: dict[int, int] = {}
    for j, item in enumerate(b):
        places[item] = places.get(item, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]
    for item in a:
        v = rows[-1]
        u = v & places.get(item, 0)
        rows.append((v + u | v - u) & full)
    return rows


def _prefix_lengths(a: Sequence[int], b: Sequence[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with every prefix of ``b``."""
    last = _columns(a, b)[-1]
    bits = np.unpackbits(np.frombuffer(last.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def common_lines(a: Sequence[int], b: Sequence[int], limit: int = 1 << 28) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``; long inputs are halved until ``limit`` bits hold the table."""
    if not a or not b:
        return []
    if len(a) > 1 and len(a) * len(b) > limit:
        half = len(a) // 2
        split = int(np.argmax(_prefix_lengths(a[:half], b) + _prefix_lengths(a[half:][::-1], b[::-1])[::-1]))
        return common_lines(a[:half], b[:split], limit) + [half + i for i in common_lines(a[half:], b[split:], limit)]
    rows, out, i, j = _columns(a, b), [], len(a), len(b) - 1
    while i > 0 and j >= 0:
        if rows[i] >> j & 1:
            j -= 1
            continue
        i -= 1
        if rows[i] >> j & 1:
            out.append(i)
            j -= 1
    return out[::-1]


def _nearness(a: str, b: str) -> int:
    """Length of the common prefix of two paths."""
    return next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import xxhash

    for batch in batches:
        hashes = [[xxhash.xxh3_64_intdigest(line) - (1 << 63) for line in page_lines(html or "")[0]] for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in KEY), batch["host"], batch["path"], pa.array(hashes, pa.list_(pa.int64()))],
                                         [*KEY, "host", "path", "hashes"])


def _find_template(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for page in batch.select(["path", "hashes", "near"]).to_pylist():
            near = max(page["near"], key=lambda other: _nearness(other["path"], page["path"]))
            known = set(near["hashes"])
            repeated = [i for i, h in enumerate(page["hashes"]) if h in known]
            found.append([repeated[i] for i in common_lines([page["hashes"][i] for i in repeated], near["hashes"])])
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in KEY), pa.array(found, pa.list_(pa.int32()))], [*KEY, "template"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, templates = [], [t or [] for t in batch["template"].to_pylist()]
        for html, template in zip(batch["html"].to_pylist(), templates):
            lines, marks = page_lines(html or "")
            wanted = INSIDE if INSIDE in marks else OUTSIDE
            repeated = set(template) if wanted == OUTSIDE else ()
            texts.append("\n\n".join(line for i, line in enumerate(lines) if marks[i] == wanted and i not in repeated))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, templates), pa.int32())],
                                         ["page_id", "url", "text", "shared_lines"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: its blocks in page order, parted by an empty line.

    Pages whose URLs differ only in scheme, query, fragment or a final slash
    count as versions of one page and are not compared with each other.  A page
    without an id or URL, or alone on its host, is judged by markup only.  A null page
    counts as empty and has an empty text.  Every input row gives one row, also rows that
    repeat an id; other columns are ignored.

    Returns page_id, url, text and shared_lines, the number of lines aligned with the nearest page.
    """
    spark, folder = pages.sparkSession, new_run_dir(pages.sparkSession, "pages")
    id_type = pages.schema[id_col].dataType.simpleString()
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         F.xxhash64(url_col, html_col).alias("version"))
    url = F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.-]*:|[?#].*$", "")
    sited = pages.select("*", F.lower(F.regexp_extract(url, "^//([^/]*)", 1)).alias("host"), F.regexp_replace(url, "^//[^/]*|/+$", "").alias("path"))
    sited.where("host != ''").mapInArrow(
        _hash_lines, f"page_id {id_type}, version bigint, host string, path string, hashes array<bigint>").write.parquet(f"{folder}/lines")
    hashed = spark.read.parquet(f"{folder}/lines")
    paths = placed(hashed.groupBy("host", "path").agg(F.min("hashes").alias("hashes")), ["host", "path"])
    beside = paths.select("host", F.explode(F.array(F.col("place") - 1, F.col("place") + 1)).alias("place"), F.struct("path", "hashes").alias("page"))
    near = paths.select("host", "path", "place").join(
        beside.groupBy("host", "place").agg(F.sort_array(F.collect_list("page")).alias("near")), ["host", "place"]).drop("place")
    found = hashed.join(near, ["host", "path"]).mapInArrow(_find_template, f"page_id {id_type}, version bigint, template array<int>")
    found.where("size(template) > 0").dropDuplicates(list(KEY)).write.parquet(f"{folder}/template")
    return pages.join(spark.read.parquet(f"{folder}/template"), list(KEY), "left").mapInArrow(
        _extract, f"page_id {id_type}, url string, text string, shared_lines int")
