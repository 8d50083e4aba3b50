"""Main text of web pages by deducing each host's template.

A page is read as a series of tokens: containers as they open, and text blocks, each told from its like by
its element path and by how often it came before. Tokens found on exactly the same pages of a host form an
equivalence class. A class is valid if it has several tokens, always in one order. Valid classes are nested
by position into the page's template, and the slots between the template's tokens hold what the page itself
says. Element and class names are hints on which slots surround an article.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.tables import Scratch
from scorecraft.llm.urls import host_and_path

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
#: Elements that stand within a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that open a token of their own, and may be named for what they hold.
CONTAINERS = set("article aside body div dl footer form header html main nav ol section table ul".split())
#: Elements that surround an article.
AROUND = set("aside button dialog footer form head header menu nav noscript select template".split())
#: Words that name such surroundings in class, id or role, and words that may stand beside them in one name.
ROLES = set("ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent discussion disqus "
            "footer gdpr header menu modal nav navbar navigation newsletter notice notices popup promo related replies search share sidebar social sponsored subscribe toolbar widget".split())
BESIDE = set("area articles bar block bottom box buttons container content form inner items left links list main message outer panel policy posts primary right secondary section "
             "site signup thread top wrap wrapper".split())


class Part(NamedTuple):
    """A text block, or a container that opens (no text)."""

    path: str
    text: str
    linked: bool
    article: bool
    around: bool
    named: bool


def names_surroundings(attributes: str) -> bool:
    """Whether a whole name in class, id or role says so: `cookie-notice` does, `has-sidebar` and `share-prices` do not."""
    names = (n for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split())
    return any(not ROLES.isdisjoint(w) and w <= ROLES | BESIDE for n in names for w in ({x for x in re.split(r"[^a-z]+", n) if x},))


def parts(html: str | None) -> list[Part]:
    """Containers and text blocks in page order.

    `around` marks what lies in an element that surrounds articles, or is named so within an article; `named`
    what lies in one that is only named so, and may be a wrapper of the article.
    """
    html = html or ""
    stack: list[tuple[str, str, bool, bool, bool]] = []
    out, held, at = [], [], 0
    link, linked, plain = False, 0, 0

    def hold(piece: str):
        nonlocal linked, plain
        if piece:
            held.append(piece)
            linked, plain = linked + link * len(piece), plain + (not link) * len(piece)

    def flush():
        nonlocal linked, plain
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            out.append(Part(stack[-1][1] if stack else "", text, linked > plain, *(stack[-1][2:] if stack else (False,) * 3)))
        linked = plain = 0

    while match := MARKUP.search(html, at):
        hold(html[at:match.start()])
        at = match.end()
        closing, name, attributes = match[1] or match[4], (match[2] or match[5] or "").lower(), match[3] or match[6] or ""
        if not name or name in INLINE:
            if name in ("br", "img", "wbr"):
                held.append(" ")
            elif name == "a":
                link = not closing
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        if stack and name == stack[-1][0] and name in ("li", "dt", "dd", "tr", "td", "th", "option"):
            stack.pop()
        if name in VOID:
            continue
        path, article, around, named = stack[-1][1:] if stack else ("", False, False, False)
        role = name in CONTAINERS and name not in ("html", "body", "main", "article") and names_surroundings(attributes)
        around = around or name in AROUND and not (name == "header" and article) or role and article
        stack.append((name, f"{path}/{name}", article or name == "article", around, named or role and not article))
        if name in CONTAINERS:
            out.append(Part(stack[-1][1], "", False, *stack[-1][2:]))
    hold(html[at:])
    flush()
    return out


def tokens(page: list[Part]) -> list[int]:
    """A number for each part; the same text at the same path gets another one each time it comes again."""
    seen, out = Counter(), []
    for part in page:
        token = f"{part.path}\n{part.text}"
        seen[token] += 1
        out.append(xxhash.xxh64_intdigest(f"{seen[token]}\n{token}") - (1 << 63))
    return out


def nested(page: list[int], classes: list[list[int]]) -> list[int]:
    """Places of the template's tokens on a page.

    Classes come from the outermost. One that is on the page in its own order takes part if it lies
    within a single slot of those before it.
    """
    place, found = {t: i for i, t in enumerate(page)}, []
    for tokens_of_class in classes:
        at = [place.get(t, -1) for t in tokens_of_class]
        if at[0] >= 0 and all(a < b for a, b in zip(at, at[1:])) and bisect_left(found, at[0]) == bisect_left(found, at[-1]):
            for i in at:
                insort(found, i)
    return found


def slots_text(page: list[Part], template: list[int]) -> list[str]:
    """Texts from the first to the last slot that a page fills with text of its own, rather than with links.

    What the template says in between, such as a heading that every article has, belongs to the article. A
    page that says nothing of its own keeps all texts.
    """
    usable = lambda i: page[i].text and not page[i].around and not page[i].named
    fixed, own = set(template), []
    for start, end in zip([0, *template], [*template, len(page)]):
        filled = [i for i in range(start, end) if usable(i) and i not in fixed]
        if not template or sum(len(page[i].text) * (-1 if page[i].linked else 1) for i in filled) > 0:
            own += filled
    first, last = (own[0], own[-1]) if own else (0, len(page) - 1)
    return [page[i].text for i in range(first, last + 1) if usable(i)]


def main_text(html: str | None, classes: list[list[int]]) -> str:
    """The article's blocks joined by empty lines: those of a marked article, else those that fill the template's slots."""
    page = parts(html)
    article = [p for p in page if p.article and p.text and not p.around]
    texts = [p.text for p in article if not p.named]
    if not texts:
        # An article within a named element: that is a wrapper, unless the page has more to say elsewhere.
        texts = max([p.text for p in article], slots_text(page, nested(tokens(page), classes)), key=lambda found: sum(map(len, found)))
    return "\n\n".join(texts)


def host_templates(pages: DataFrame, scratch: Scratch, least_pages: int = 3, least_share: float = 0.5) -> DataFrame:
    """(host, template): the valid equivalence classes of each host, those on most pages first.

    A class needs `least_pages` different pages, and `least_share` of the host's, which bounds a template by
    the length of pages. Pages with the same parts count once. The pages that have a token are represented by
    the sum of their hashes, which adds up in parts, so a host with most of all pages needs no large group.
    """
    def read(batches):
        for batch in batches:
            found = [tokens(parts(html.as_py())) for html in batch.column(1)]
            sizes = [len(f) for f in found]
            at = pa.array([i for i, n in enumerate(sizes) for _ in range(n)], pa.int64())
            same = pa.array([xxhash.xxh64_intdigest(repr(f)) - (1 << 63) for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), same.take(at), pa.array([t for f in found for t in f], pa.int64()),
                                              pa.array([i for n in sizes for i in range(n)], pa.int32())], ["host", "page", "token", "at"])
    seen = scratch.save(pages.select("host", "html").mapInArrow(read, "host string, page long, token long, at int").distinct())
    sizes = seen.where("at = 0").groupBy("host").agg(F.count("*").alias("all"))
    vectors = seen.groupBy("host", "token").agg(F.count("*").alias("pages"), F.sum(F.shiftright(F.xxhash64("page"), 24)).alias("vector"))
    frequent = scratch.save(vectors.where(F.col("pages") >= least_pages).join(sizes, "host").where(F.col("pages") >= least_share * F.col("all")).drop("all"))
    ordered = seen.join(frequent, ["host", "token"]).groupBy("host", "vector", "pages", "page").agg(
        F.array_sort(F.collect_list(F.struct("at", "token")))["token"].alias("tokens"))
    valid = ordered.where(F.size("tokens") > 1).groupBy("host", "vector", "pages", "tokens").count().where("count = pages")
    return scratch.save(valid.groupBy("host").agg(F.array_sort(F.collect_list(F.struct((-F.col("pages")).alias("rank"), "tokens")))["tokens"].alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and `text`, the main text, of every row of `pages` (page_id, url, html).

    White space in a block becomes one space and blocks are joined by two newlines. Null and empty pages
    have empty text. Pages without a host share one template. Repeated rows give repeated results. A host
    with fewer than three different pages has no template: only names then tell what surrounds its articles.
    """
    scratch = Scratch(pages.sparkSession, "webpages")
    hosted = pages.select("page_id", "url", "html", host_and_path("url")[0].alias("host"))

    def extract(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), t.as_py() or []) for h, t in zip(htmls, templates)], pa.string())
    text = F.arrow_udf(extract, "string")("html", "template")
    return hosted.join(host_templates(hosted, scratch), "host", "left").select("page_id", "url", text.alias("text"))
