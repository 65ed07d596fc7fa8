"""Main text of web pages through wrappers inferred for each host.

Pages of one host come from few templates.  A wrapper is a union-free regular
expression over tags and text: it starts as one page's token stream and is
aligned with one page after the other.  Where they differ, tags that only some
pages have become optional groups, neighbours of the same kind become one
repeated group, and text becomes a slot.  The slots in the article, outside
menus, adverts and the like, hold the main text.

Hosts without article elements have their template told by its text as well:
what most of their pages repeat in a place belongs to it.
"""

from __future__ import annotations

import hashlib
import html as entities
import json
import re
from collections import Counter
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .common import free_name, stored, with_struct

SLOT = "#"
COUNTED = 100_000  # texts that a task counts before it hands them over
DEEPEST = 150  # of elements nested deeper, paths name only what tells menus and articles apart

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>[^>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^>\"']*+)*+)>"
    r"|<[!?][^>]*+>", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements that do not break a line of text, and those without an end tag.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br img".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these ends an open one of the same group.
ENDED_BY = {t: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for t in group}
BLOCKS_END_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                   "main nav ol p pre section table ul".split())
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements, and words in class, id or role, of what surrounds an article.
CHROME = set("head nav header footer aside form button menu dialog".split())
CHROME_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                   "footer header menu nav navbar navigation newsletter notice popup promo related share sharing "
                   "sidebar social sponsored subscribe toolbar widget".split())


def kind_of(tag: str, attributes: str) -> str:
    """An element's name in wrappers; ``!`` marks what surrounds an article."""
    names = {w for m in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(m).lower())}
    return f"{tag}!" if tag in CHROME or names & CHROME_NAMES else tag


def blocks(page: str):
    """(path of open elements, text) of every block of text, in page order."""
    stack: list[tuple[str, str]] = []  # tag and path of every open element
    n_open: Counter[str] = Counter()
    text: list[str] = []
    at = 0

    def block():
        words = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        return [(stack[-1][1] if stack else "", words)] if words else []

    def close():
        n_open[stack.pop()[0]] -= 1

    for m in TOKEN.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in INLINE:
            if tag in ("br", "img"):
                text.append(" ")
            continue
        yield from block()
        if m["end"]:
            if n_open[tag]:
                while stack[-1][0] != tag:
                    close()
                close()
            continue
        last = stack[-1][0] if stack else ""
        if last in ENDED_BY.get(tag, ()) or last == "p" and tag in BLOCKS_END_P:
            close()
        if tag not in EMPTY:
            path, kind = stack[-1][1] if stack else "", kind_of(tag, m["rest"])
            if len(stack) < DEEPEST or (kind.endswith("!") and "!" not in path) or (
                    kind in ARTICLE and kind not in path.split("/")):
                path = f"{path}/{kind}" if path else kind
            stack.append((tag, path))
            n_open[tag] += 1
    text.append(page[at:])
    yield from block()


def place(path: str, words: str) -> str:
    """Short stand-in for a text in its place."""
    return hashlib.blake2b(f"{path}\0{words}".encode("utf-8", "surrogatepass"), digest_size=12).hexdigest()


def in_article(path: str) -> bool:
    return not ARTICLE.isdisjoint(path.split("/"))


# A wrapper is a list of groups [kind, optional, repeated, inner groups].

def stream(found: list[tuple[str, str]]) -> list:
    """A page, given by its blocks, as the wrapper that fits it alone."""
    root: list = []
    for path, _ in found:
        level = root
        for kind in path.split("/") if path else []:
            if not level or level[-1][0] != kind:
                level.append([kind, False, False, []])
            level = level[-1][3]
        level.append([SLOT, False, False, []])
    return fold(root)


def fold(groups: list) -> list:
    """Turn neighbours of the same kind into one repeated group, at all levels."""
    return fold_level([[kind, optional, repeated, fold(inner)] for kind, optional, repeated, inner in groups])


def fold_level(groups: list) -> list:
    folded: list = []
    for kind, optional, repeated, inner in groups:
        if folded and folded[-1][0] == kind:
            before = folded[-1]
            folded[-1] = [kind, before[1] and optional, True, align(before[3], inner)]
        else:
            folded.append([kind, optional, repeated, inner])
    return folded


def align(a: list, b: list) -> list:
    """The wrapper that fits whatever ``a`` or ``b`` fits."""
    def both(pairs):
        return [[x[0], x[1] or y[1], x[2] or y[2], align(x[3], y[3])] for x, y in pairs]

    kinds = [g[0] for g in a], [g[0] for g in b]
    if kinds[0] == kinds[1]:
        return both(zip(a, b))
    merged: list = []
    i = j = 0
    for m in SequenceMatcher(None, *kinds, autojunk=False).get_matching_blocks():
        merged += [[kind, True, repeated, inner] for kind, _, repeated, inner in a[i:m.a] + b[j:m.b]]
        merged += both(zip(a[m.a:m.a + m.size], b[m.b:m.b + m.size]))
        i, j = m.a + m.size, m.b + m.size
    return fold_level(merged)


def expression(wrapper: list) -> str:
    """A wrapper written as a regular expression over tags and ``#`` slots."""
    def one(kind, optional, repeated, inner):
        body = SLOT if kind == SLOT else f"<{kind}>{expression(inner)}</{kind}>"
        mark = "*" if optional and repeated else "?" if optional else "+" if repeated else ""
        return f"({body}){mark}" if mark else body
    return "".join(one(*g) for g in wrapper)


def slots(wrapper: list, path: tuple[str, ...] = ()):
    """Paths of the wrapper's slots."""
    for kind, _, _, inner in wrapper:
        if kind == SLOT:
            yield "/".join(path)
        else:
            yield from slots(inner, (*path, kind))


def main_text(page: str, content: set[str], template: set[str]) -> str:
    """Text in the ``content`` slots.

    That of the article, if the page has one, is whole.  Otherwise the texts of
    the ``template`` go, but for headings of what stays.  If under a quarter of
    the blocks and of the characters is left, the page is a copy of others on
    its host, and all the text is its own.
    """
    found = [(path, words) for path, words in blocks(page) if path in content]
    article = [words for path, words in found if in_article(path)]
    if article or not template:
        return "\n\n".join(article or [words for _, words in found])
    own: list[str] = []
    titles = False  # whether the text below stays
    for path, words in reversed(found):
        titles = place(path, words) not in template or titles and path.rpartition("/")[2] in HEADINGS
        own += [words] if titles else []
    whole = [words for _, words in found]
    if 4 * len(own) < len(whole) and 4 * sum(map(len, own)) < sum(map(len, whole)):
        return "\n\n".join(whole)
    return "\n\n".join(reversed(own))


def merge_wrappers(wrappers: DataFrame) -> DataFrame:
    """One wrapper (host, wrapper) per host from the many that tasks inferred.

    Equal ones count once, and those of a large host are aligned in groups
    first, so that no task holds all of them.
    """
    def whole(table: pa.Table) -> pa.Table:
        wrapper: list = []
        for i, text in enumerate(sorted(table.column("wrapper").to_pylist())):
            wrapper = align(wrapper, json.loads(text)) if i else json.loads(text)
        return pa.table({"host": table.column("host")[:1], "wrapper": [json.dumps(wrapper)]})

    for groups in (256, 1):
        wrappers = (wrappers.distinct().groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(groups)))
                    .applyInArrow(lambda _, table: whole(table), "host string, wrapper string"))
    return wrappers


def infer_templates(pages: DataFrame, host: str, html: str) -> DataFrame:
    """One row (host, wrapper, template) per host, from all its pages.

    ``template`` has the texts, in their places, that more than half of the
    host's pages without an article have, and two at least.
    """
    def partial(batches):
        wrappers: dict[str, list] = {}
        counts: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            for name, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = list(blocks(page.as_py() or ""))
                made = stream(found)
                wrappers[name] = align(wrappers[name], made) if name in wrappers else made
                if found and not any(in_article(path) for path, _ in found):
                    counts[name, ""] += 1
                    counts.update({(name, place(path, words)) for path, words in found})
            if len(counts) > COUNTED:
                yield rows([(*key, n, None) for key, n in counts.items()])
                counts.clear()
        yield rows([(*key, n, None) for key, n in counts.items()] + [(name, None, None, json.dumps(w)) for name, w in wrappers.items()])

    def rows(made: list[tuple]) -> pa.RecordBatch:
        kinds = {"host": pa.string(), "place": pa.string(), "n": pa.int64(), "wrapper": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in made], k) for i, k in enumerate(kinds.values())], list(kinds))

    found = stored(pages.select(host, html).mapInArrow(partial, "host string, place string, n long, wrapper string"), "page-parts")
    counted = found.where("wrapper is null").groupBy("host", "place").agg(F.sum("n").alias("n"))
    total = counted.where("place = ''").select("host", F.col("n").alias("pages"))
    repeated = (counted.where("place <> '' and n > 1").join(total, "host").where("2 * n > pages")
                .groupBy("host").agg(F.collect_list("place").alias("template")))
    return merge_wrappers(found.where("wrapper is not null").select("host", "wrapper")).join(repeated, "host", "left")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "main_text") -> DataFrame:
    """Add ``into``: struct<text> with the main text of every page.

    Blocks are joined by an empty line, white space within one is a single
    space.  A page without an article or main element gives all its text
    outside menus, adverts and the like.  Text that more than half of a host's
    pages repeat in the same place is left out.  Null or empty pages give an empty
    text; pages without a url share one wrapper; repeated rows are extracted
    alike.  A column already named ``into`` is replaced.
    """
    pages = pages.drop(into)
    host, wrapper, template = (free_name(pages, c) for c in ("host", "wrapper", "template"))
    named = pages.withColumn(host, F.lower(F.coalesce(
        F.regexp_extract(F.col(url), r"^[A-Za-z][^:/]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))))
    wrappers = stored(infer_templates(named, host, html), "wrappers").withColumnsRenamed(
        {"host": host, "wrapper": wrapper, "template": template})

    def start():
        known: dict[str, tuple[set[str], set[str]]] = {}

        def work(hosts, wrappers, templates, values):
            texts = []
            for name, text, places, page in zip(hosts.to_pylist(), wrappers, templates, values):
                if name not in known:
                    if len(known) > 1000:
                        known.clear()
                    content = {path for path in slots(json.loads(text.as_py())) if "!" not in path}
                    known[name] = content, set(places.as_py() or ())
                texts.append(main_text(page.as_py() or "", *known[name]))
            return [texts]
        return work

    joined = named.join(wrappers, host)
    return with_struct(joined, into, "text string", [host, wrapper, template, html], start).drop(host, wrapper, template)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    found = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select("page_id", "url", "main_text.text", F.length("main_text.text").cast("long").alias("n_chars"))
