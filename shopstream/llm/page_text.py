"""Main text of web pages, by wrappers inferred for each host and kind of layout.

The outline of a page is its sequence of elements and text slots, with groups
that follow each other written once as repeated.  The outlines of one host,
apart for pages with and without an element around the article, are aligned
step by step into a wrapper, a regular expression without unions: what only some
pages have becomes optional, what some repeat becomes repeated.  Where no element
marks the article, text that stands on most pages of the host is part of the
template, and only the slots whose text varies hold the article.  Every page is
then read through its wrapper.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import stored

#: Elements whose content is never text of a page.
_HIDDEN = "script|style|noscript|template|title|textarea|svg|iframe|object|select|button|canvas|audio|video"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<hidden>{_HIDDEN})\b.*?(?:</(?P=hidden)\s*>|$)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<with>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*(?:>|$)|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_REGIONS = set("article main section div nav header footer aside form ul ol dl table figure details dialog menu".split())
_BLOCKS = _REGIONS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr address figcaption body summary".split())
_ARTICLE = {"article", "main"}
_ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu"}
#: Words in class, id and role that mark parts beside the article.
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice"
    " notices pagination popup promo recommended related reply replies search share sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split()
)
#: Elements that never have content.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around the whole page, whose marks tell of the page and not of a part.
_WHOLE = {"html", "body"}
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_LONGEST_GROUP = 12
#: Parts into which the outlines of one host are dealt before their wrappers meet.
_PARTS = 64
#: Pages on which a text has to stand, at least, to be part of a host's template.
_TEMPLATE_PAGES = 3
_OUTLINE = "host string, marked boolean, wrapper string, texts array<long>, page long"


def _blocks(page: str) -> Iterator[tuple[str, str]]:
    """(region, text) of each block in page order; a region is the path of elements around it."""
    path, text = [], []

    def block() -> Iterator[tuple[str, str]]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            yield ">".join(["page", *(label for _, label in path)]), joined

    for token in _TOKEN.finditer(page):
        if token["text"]:
            text.append(token["text"])
            continue
        name = (token["name"] or "").lower()
        if name == "br":
            text.append(" ")
        words = {w for value in _NAMED.findall(token["with"] or "") for w in re.findall("[a-z]+", value.lower())}
        if name not in _REGIONS and any(n in _ARTICLE for n, _ in path):
            # A paragraph of the article is only beside it if a whole name says so, and not a part like that of "search-tip".
            words = {w for value in _NAMED.findall(token["with"] or "") for w in value.lower().strip("\"'").split()}
        marks = [] if name in _VOID | _WHOLE else sorted(words & _ASIDE_WORDS)
        closes = token["end"] and any(n == name for n, _ in path)
        if name in _BLOCKS or marks or closes:
            yield from block()
        if closes:
            while path.pop()[0] != name:
                pass
        elif not token["end"] and (name in _REGIONS or marks) and not (token["with"] or "").endswith("/"):
            path.append((name, ".".join([name, *marks])))
    yield from block()


def _grouped(items: list[str]) -> list[str]:
    """Write groups of items that follow each other once, as repeated."""
    for size in range(1, _LONGEST_GROUP + 1):
        out, at = [], 0
        while at < len(items):
            group, end = items[at : at + size], at + size
            while items[end : end + size] == group:
                end += size
            if end > at + size:
                out.append(group[0] if size == 1 and group[0].endswith(")+") else f"({' '.join(group)})+")
                at = end
            else:
                out.append(items[at])
                at += 1
        items = out
    return items


def _folded(items: list[list], groups: set[str]) -> list[list]:
    """Write single occurrences of groups that the other side repeats as repeated, too."""
    for group in groups:
        inner, at = group[1:-2].split(" "), 0
        while at <= len(items) - len(inner):
            part = items[at : at + len(inner)]
            if [i for i, _ in part] == inner:
                items[at : at + len(inner)] = [[group, all(o for _, o in part)]]
            at += 1
    return items


def align(a: list[list], b: list[list]) -> list[list]:
    """The wrapper of two wrappers, each a list of [item, whether it is optional]."""
    repeated = [{i for i, _ in w if i.endswith(")+")} for w in (a, b)]
    a, b = _folded(a, repeated[1] - repeated[0]), _folded(b, repeated[0] - repeated[1])
    out: list[list] = []
    for kind, i, i_end, j, j_end in SequenceMatcher(None, [x for x, _ in a], [x for x, _ in b], False).get_opcodes():
        if kind == "equal":
            out += [[x, p or q] for (x, p), (_, q) in zip(a[i:i_end], b[j:j_end], strict=True)]
        else:
            out += [[x, True] for x, _ in a[i:i_end] + b[j:j_end]]
    return out


def _aside(region: str) -> bool:
    """Whether a region lies beside the article; a header inside an article belongs to it."""
    inside = False
    for label in region.split(">"):
        name, *marks = label.split(".")
        if marks or name in _ASIDE or (name == "header" and not inside):
            return True
        inside |= name in _ARTICLE
    return False


def _marked(regions: Iterable[str]) -> bool:
    """Whether a page with these regions has its article in article or main elements."""
    return any(_ARTICLE & set(r.split(">")) and not _aside(r) for r in regions)


def article_slots(wrapper: list[list]) -> list[str]:
    """Regions that hold the article: those in article or main elements if the layout has any, else all not beside it."""
    regions = {r for item, _ in wrapper for r in re.sub(r"[()+]", "", item).split(" ")}
    kept = {r for r in regions if not _aside(r)}
    return sorted({r for r in kept if _ARTICLE & set(r.split(">"))} or kept)


def _digest(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The outline of each page and, of those that don't mark their article, the digests of its texts and of the whole page."""
    for batch in batches:
        marked, rows, texts, whole = [], [], [], []
        for page in batch.column("html").to_pylist():
            blocks = list(_blocks(page))
            regions = [region for region, _ in blocks]
            marked.append(_marked(set(regions)))
            rows.append(json.dumps([[i, False] for i in _grouped(regions)]))
            texts.append([] if marked[-1] else sorted({_digest(*b) for b in blocks if not _aside(b[0])}))
            whole.append(0 if marked[-1] else _digest(*(text for _, text in blocks)))
        kinds = {"marked": (marked, pa.bool_()), "wrapper": (rows, pa.string()), "texts": (texts, pa.list_(pa.int64())), "page": (whole, pa.int64())}
        yield pa.record_batch({"host": batch.column("host")} | {name: pa.array(values, kind) for name, (values, kind) in kinds.items()})


def _aligned(group: pd.DataFrame) -> pd.DataFrame:
    wrapper, *others = (json.loads(w) for w in sorted(group["wrapper"], key=lambda w: (-len(w), w)))
    for other in others:
        wrapper = align(wrapper, other)
    return group.iloc[:1][["host", "marked"]].assign(wrapper=json.dumps(wrapper))


def wrappers(outlines: DataFrame) -> DataFrame:
    """(host, marked, wrapper) over the outlines of all pages; equal ones count once, and a large host is aligned in parts.

    Pages that mark their article by an element have a wrapper of their own, and so have the others of the host.
    """
    outlines = outlines.select("host", "marked", "wrapper").distinct()
    parts = outlines.groupBy("host", "marked", F.pmod(F.hash("wrapper"), F.lit(_PARTS))).applyInPandas(_aligned, outlines.schema)
    return parts.groupBy("host", "marked").applyInPandas(_aligned, outlines.schema)


def template_texts(outlines: DataFrame) -> DataFrame:
    """(host, template): digests of the texts that stand on more than half of a host's pages without an article element.

    Copies of a single page make no template, however many there are.
    """
    pages = outlines.where("not marked")
    n_pages = pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    held = pages.select("host", "page", F.explode("texts").alias("text")).groupBy("host", "text")
    often = held.agg(F.count("*").alias("n"), F.min("page").alias("least"), F.max("page").alias("most"))
    often = often.where((F.col("n") >= _TEMPLATE_PAGES) & (F.col("least") != F.col("most")))
    return often.join(n_pages, "host").where("2 * n > n_pages").groupBy("host").agg(F.collect_list("text").alias("template"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots: dict[str, set[str]] = {}
        texts = []
        columns = (batch.column(c).to_pylist() for c in ("html", "with_article", "without_article", "template"))
        for page, with_article, without_article, template in zip(*columns, strict=True):
            blocks = list(_blocks(page))
            marked = _marked({region for region, _ in blocks})
            wrapper = with_article if marked else without_article
            if wrapper not in slots:
                slots[wrapper] = set(article_slots(json.loads(wrapper)))
            blocks = [b for b in blocks if b[0] in slots[wrapper]]
            if template and not marked:
                fixed = set(template)
                blocks = [b for b in blocks if _digest(*b) not in fixed] or blocks
            texts.append("\n\n".join(text for _, text in blocks))
        yield pa.record_batch(
            {
                "page_id": batch.column("page_id"),
                "url": batch.column("url"),
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            }
        )


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    Blocks of the article stand in page order with an empty line between them;
    white space inside a block is one space.  Pages without html or article have
    an empty text.  Pages whose url is null or has no host count as one host.
    A page that has nothing but texts of its host's template keeps them.

    The wrappers are written before the pages meet them, so Spark knows their size:
    it sends them to the pages where they are small, and else joins by host.
    """
    host = F.lower(F.regexp_extract(F.coalesce(pages["url"], F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    read = pages.select(
        pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"), F.coalesce(pages["html"], F.lit("")).alias("html"), host.alias("host")
    )
    outlines = stored(read.select("host", "html").mapInArrow(_outlines, _OUTLINE), "page-outlines")
    of_host = wrappers(outlines).groupBy("host").agg(
        F.max(F.when(F.col("marked"), F.col("wrapper"))).alias("with_article"),
        F.max(F.when(~F.col("marked"), F.col("wrapper"))).alias("without_article"),
    )
    of_host = stored(of_host.join(template_texts(outlines), "host", "left"), "page-wrappers")
    return read.join(of_host, "host").mapInArrow(_read, "page_id long, url string, text string, n_chars long")
