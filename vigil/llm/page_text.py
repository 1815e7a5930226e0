"""The main text of a web page: the contiguous stretch of its tokens with the highest total score.

Words score positive and tags negative, with weights learned from pages whose content is marked.
One scan finds the best stretch.  Elements that never hold article text score nothing, unless the
page's article stands inside them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Mapping
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import bounded_sample, send_few_texts

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|textarea|title|noscript|iframe|svg|select)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][\w:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
#: Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold no article text, whatever they say.
ASIDE = frozenset("nav footer aside form button menu dialog label head".split())
ARTICLE = ("article", "main")
#: Score of a tag that the marked pages do not use, and the least cost of one that only stands outside articles.
UNSEEN, OUTSIDE = -0.2, 20.0
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Class, id and role names of parts that hold no article text.  Names such as no-sidebar only describe the page around such a part.
ASIDE_NAME = re.compile(
    r"(?<!\S)(?!(?:\S*[_-])?(?:no|not|non|without|with|has|have|hide|is|open|closed|enabled|disabled|layout|content)(?![^\s_-]))"
    r"(?:\S*[_-])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|side|"
    r"nav\w*|menu|breadcrumbs?|masthead|footer|comments?|replies|reply|respond|disqus|related|recommended|share|sharing|social|"
    r"widget|toolbar|pagination|pager|login|search|complementary|contentinfo)(?![^\s_-])",
    re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def skipped_parts(names: list[str], parents: list[int], asides: list[bool], sizes: list[int]) -> list[bool]:
    """Which elements of a page, parents first, stand in a part without article text.

    ``asides`` has the elements that look like such a part and ``sizes`` the text directly in each.
    What is or holds ``main`` is none.  The same goes for an article if the page has no other, so
    that comments and teasers marked as articles stay out.  A form is none if it holds such an article
    or most of the text.
    """

    def spare(element: int) -> None:
        while element:
            asides[element] = False
            element = parents[element]

    def within() -> list[bool]:
        skipped = [False] * len(names)
        for k in range(1, len(names)):
            skipped[k] = asides[k] or skipped[parents[k]]
        return skipped

    mains = [k for k, name in enumerate(names) if name == "main"]
    for k in mains:
        spare(k)
    forms = [k for k, name in enumerate(names) if name == "form" and asides[k]]
    for k in forms:
        asides[k] = False
    skipped = within()
    articles = [k for k, name in enumerate(names) if name == "article"]
    if articles and all(skipped[k] for k in articles):
        for k in articles:
            if mains:
                asides[k] = False
            else:
                spare(k)
        skipped = within()
    if forms:
        held = [0 if skip else size for skip, size in zip(skipped, sizes)]
        frames = [name in ARTICLE and not skip for skip, name in zip(skipped, names)]
        for k in range(len(names) - 1, 0, -1):
            held[parents[k]] += held[k]
            frames[parents[k]] |= frames[k]
        for k in forms:
            asides[k] = not frames[k] and 2 * held[k] <= held[0]
        skipped = within()
    return skipped


def tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """Cut a page into (kind, value, aside, framed) with ``text`` pieces and ``tag`` names.

    ``aside`` tells whether it stands in a part without article text, and ``framed`` whether it can
    belong to the article: inside ``article`` or ``main``, or anywhere if the page marks neither.
    """
    found: list[tuple[str, str, int]] = []  # with the innermost element; element 0 is the page
    names, parents, asides, sizes = [""], [0], [False], [0]
    open_parts: list[int] = [0]

    def add_text(text: str) -> None:
        found.append(("text", text, open_parts[-1]))
        sizes[open_parts[-1]] += len(text.strip())

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            add_text(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if m["end"]:
            if any(names[x] == name for x in open_parts):
                while names[open_parts.pop()] != name:
                    pass
        elif name not in VOID and not m["attributes"].endswith("/"):
            if name in BLOCKS and any(names[x] == "p" for x in open_parts[-4:]):  # a new block ends a paragraph left open
                while names[open_parts[-1]] not in BLOCKS:
                    open_parts.pop()
                if names[open_parts[-1]] == "p":
                    open_parts.pop()
            named = " ".join(x for pair in NAMED.findall(m["attributes"]) for x in pair)
            inside = any(names[x] in ARTICLE for x in open_parts)
            asides.append(name in ASIDE or name not in ("html", "body") and bool(ASIDE_NAME.search(named)) or not inside and (name == "header" or "header" in named.lower().split()))
            parents.append(open_parts[-1])
            open_parts.append(len(names))
            names.append(name)
            sizes.append(0)
        found.append(("tag", name, open_parts[-1]))
    if at < len(page):
        add_text(page[at:])
    skipped = skipped_parts(names, parents, asides, sizes)
    framed = [name in ARTICLE and not skip for name, skip in zip(names, skipped)]
    framed[0] = not any(framed)
    for k in range(1, len(names)):
        framed[k] |= framed[parents[k]]
    for kind, value, element in found:
        yield kind, value, skipped[element], framed[element]


def count_tokens(page: str | None) -> list[tuple[str, int, int]]:
    """In a page that marks its article: each tag's uses inside and outside it, and as "" the longest text outside."""
    counts: dict[str, list[int]] = {}
    longest, inside = 0, False
    for kind, value, aside, _ in tokens(page or ""):
        if aside:
            continue
        if kind == "text":
            longest = max(longest, 0 if inside else len(value.split()))
        elif value in ARTICLE:
            inside = not inside
        else:
            counts.setdefault(value, [0, 0])[not inside] += 1
    return [(tag, *n) for tag, n in counts.items()] + [("", 0, longest)]


def fit_tag_weights(pages: DataFrame, page: str = "html", key: str = "page_id", most_pages: int = 2_000) -> dict[str, float]:
    """What each tag costs, in words, from a sample of about ``most_pages`` pages that mark their article.

    A tag found only outside articles costs as much as the longest text found there (``OUTSIDE`` at
    least), so that crossing page furniture never pays; one found only inside costs next to nothing.
    """
    marked = pages.where(F.col(page).rlike(r"(?i)<(article|main)[\s>]")).select(key, page)
    count = F.udf(count_tokens, "array<struct<tag:string,inside:bigint,outside:bigint>>")
    rows = (
        bounded_sample(marked, key, most_pages)
        .select(F.explode(count(page)).alias("c"))
        .groupBy("c.tag")
        .agg(F.sum("c.inside").alias("inside"), F.sum("c.outside").alias("outside"), F.max("c.outside").alias("most"))
        .collect()  # a row per tag name in the sample
    )
    most = max([OUTSIDE, *(float(r["most"]) for r in rows if not r["tag"])])
    weights = {r["tag"]: -max(0.1, most * r["outside"] / (r["inside"] + r["outside"])) for r in rows if r["tag"]}
    return weights | dict.fromkeys(ARTICLE, -most)


def main_text(page: str | None, weights: Mapping[str, float] = MappingProxyType({})) -> str:
    """The blocks of the best-scoring stretch, in page order, joined by an empty line; empty if no word scores.

    Each word scores 1, each tag its weight.  Inline tags, tags without weight and tags that can stand
    within the article cost ``UNSEEN`` at most: an article may be built from any of them, whatever the
    marked pages use.  White space inside a block becomes one space.
    """
    best, best_start, best_end = 0.0, 0, 0
    total, start = 0.0, 0
    blocks: list[str] = []
    words: list[str] = []
    for kind, value, aside, framed in [*tokens(page or ""), ("tag", "html", False, False)]:
        if kind == "text":
            if not aside:
                words.append(value)
            continue
        if value not in BLOCKS:
            if value == "br":
                words.append(" ")
            if not aside:
                total += max(UNSEEN, weights.get(value, UNSEEN))
            continue
        if text := html.unescape("".join(words)).split():
            if total <= 0:
                total, start = 0.0, len(blocks)
            blocks.append(" ".join(text))
            total += len(text)
            if total > best:
                best, best_start, best_end = total, start, len(blocks)
        words.clear()
        if not aside:
            cost = weights.get(value, UNSEEN)
            total += max(UNSEEN, cost) if framed and value not in ARTICLE else cost
    return "\n\n".join(blocks[best_start:best_end])


def extract_pages(pages: DataFrame, weights: Mapping[str, float], page: str = "html") -> DataFrame:
    """Replace the page column by ``text`` and ``n_chars``, its code points; null and empty pages give an empty text."""

    send_few_texts(pages.sparkSession)
    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x, weights) for x in column.to_pylist()], pa.string())

    kept = [c for c in pages.columns if c not in (page, "text", "n_chars")]
    return pages.select(*kept, extract(page).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
