"""Main text of web pages, by deducing each host's page template from what its pages have in common.

Every tag, at its place in the page's nesting, and every loose text is a token with an occurrence vector: how
often each page of the host holds it.  Tokens with equal vectors form a class.  Classes that span several
different pages and hold tags are the template, and loose texts among them (notices, headings of boxes) are
part of it, inside articles too.  What stands in the remaining slots is the page's own text, of which the slots inside menus,
headers, footers and the like are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from buildledger.llm.common import prepare
from buildledger.llm.url_trust import host_of

# Different pages of a host that must share a class before it counts as template.
MIN_PAGES = 3
# Templates with more tokens in total are joined by a shuffle instead of being sent to every task.
BROADCAST_TOKENS = 1_000_000

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|object|select|title)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*+>|\Z)"""
    r"""|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^<>]*+>""", re.S | re.I)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
# Elements that go on until they are closed, so that they tell where a text belongs.
_CONTAINERS = frozenset("html head body main article section aside header footer nav div form ul ol dl table figure button menu dialog".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i iframe ins kbd label mark object q s samp select small span strike strong sub sup svg time tt u var wbr".split())
_OTHER_ELEMENTS = frozenset("head nav aside header footer form button menu dialog".split())
_OTHER_LABELS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies footer
    header menu nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsored subscribe
    complementary contentinfo search""".split())
# Words of a label that only say what shape a slot has, as in comment-list, and words that make it tell of the page itself.
_SHAPES = frozenset("area bar block box container list section widget wrap wrapper".split())
_OF_THE_PAGE = frozenset("content has is main no not with without".split())
_MAIN = frozenset({"article", "main"})
# Labels of these describe the page or the text itself, not a slot for other things.
_NEVER_OTHER = _MAIN | {"html", "body"}


def _is_other(label: str) -> bool:
    """Whether a class, id or role marks a slot for other things: by itself, or by the last word that isn't a shape."""
    if label in _OTHER_LABELS:
        return True
    words = re.split("[-_]+", label)
    while len(words) > 1 and words[-1] in _SHAPES:
        words.pop()
    return words[-1] in _OTHER_LABELS and _OF_THE_PAGE.isdisjoint(words)


def slots(page: str) -> Iterator[tuple[tuple[str, ...], bool, str]]:
    """The blocks of text of a page in order: where they stand, whether that is a slot for other things, the text."""
    stack: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    at = 0

    def block():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tuple(label for _, label, _ in stack), any(other for _, _, other in stack), text

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            parts.append(page[at:match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name or name in _INLINE:
            continue
        yield from block()
        if name not in _CONTAINERS:
            continue
        if match[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif not match[4].endswith("/"):
            labels = " ".join(a or b or c for a, b, c in _LABEL.findall(match[4])).lower().split()
            other = name in _OTHER_ELEMENTS or name not in _NEVER_OTHER and any(map(_is_other, labels))
            stack.append((name, ".".join([name, *labels]), other))
    parts.append(page[at:])
    yield from block()


def _key(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\x00".join(parts).encode("utf-8", "surrogatepass")) - (1 << 63)


def _is_main(place: tuple[str, ...]) -> bool:
    return any(label.split(".")[0] in _MAIN for label in place)


def template_tokens(blocks: list[tuple[tuple[str, ...], bool, str]]) -> Counter:
    """How often the blocks of a page hold each token: (key, whether a text)."""
    found: Counter = Counter()
    for place, other, text in blocks:
        found.update({(_key(*place[:n + 1]), False) for n in range(len(place))})
        if not other:
            found[_key(*place, text), True] += 1
    return found


def main_text(page: str, template: frozenset[int]) -> str:
    """The text that isn't template in the page's own slots: those of its article if that has any, else all."""
    return _own_text(slots(page), template)


def _own_text(blocks: Iterable[tuple[tuple[str, ...], bool, str]], template: frozenset[int]) -> str:
    own = [(place, text) for place, other, text in blocks if not other and not (template and _key(*place, text) in template)]
    article = [text for place, text in own if _is_main(place)]
    return " ".join(article or [text for _, text in own])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, the keys of the texts that belong to the host's template.

    Pages are told apart by their main text, so that copies of one page don't turn it into template, even if
    adverts or scripts around it differ.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                blocks = list(slots(page))
                own = _key(_own_text(blocks, frozenset()))
                rows += [(host, key, is_text, own, n) for (key, is_text), n in template_tokens(blocks).items()]
            yield pd.DataFrame(rows, columns=["host", "token", "is_text", "page", "n"])

    tokens = (pages.select(host_of(F.col("url")).alias("host"), "html").where("html IS NOT NULL")
              .mapInPandas(count, "host string, token long, is_text boolean, page long, n int"))
    vectors = tokens.distinct().groupBy("host", "token", "is_text").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector")).where(F.col("pages") >= MIN_PAGES)
    return (vectors.groupBy("host", "pages", "vector")
            .agg(F.count_if(~F.col("is_text")).alias("tags"), F.collect_set(F.when(F.col("is_text"), F.col("token"))).alias("texts"))
            .where("tags > 0 AND size(texts) > 0").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    Character references are decoded, white space within a block becomes one space, and blocks are joined
    by one space.  Missing and empty pages give an empty text; repeated rows are kept; pages without a host
    count as pages of one host.
    """
    prepare(pages.sparkSession)
    templates = deduce_templates(pages).checkpoint()
    if (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= BROADCAST_TOKENS:
        templates = F.broadcast(templates)

    @F.pandas_udf("string")
    def extract(html_pages: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([main_text(p or "", frozenset(() if t is None else t)) for p, t in zip(html_pages, known)], dtype=object)

    return (pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(templates, "host", "left")
            .select("page_id", "url", extract("html", "template").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
