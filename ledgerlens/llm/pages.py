"""The main text of web pages, as the best-scoring stretch of each page.

A page is a sequence of words and tags.  Words score by the parts of the page
they stand in, tags cost a little, and one linear scan finds the contiguous
stretch with the highest sum.  The weights come from pages whose markup names
their main part (one ``article`` or ``main`` element); names of page parts that
are known beforehand count as if they had been seen on a few pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages that weights are learned from, at most.
SAMPLE_PAGES = 2_000
#: Words with which a name known beforehand enters the counts.
PRIOR_WORDS = 50
#: Cost of a tag, in words of plain text.
TAG_COST = 0.2

#: Names of page parts that hold no main text, as tags, roles or parts of class names and ids.
SURROUNDINGS = (
    "ad ads advert advertisement alert aside author-bio banner breadcrumb breadcrumbs byline comment comments consent cookie cookies disqus "
    "footer form gdpr hidden login masthead menu modal nav navbar navigation newsletter notice outbrain pagination pager popup promo promotion "
    "recommended related reply replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe taboola tags toolbar "
    "topbar widget widgets dialog button select contentinfo complementary"
).split()
#: Names of parts that hold it.
CONTENT = "article articlebody body-text content entry main post post-body story".split()

# In a tag, a quote opens a quoted value only after an equals sign.  Of the elements that are skipped whole, only a drawing can close itself.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^<>]*/>|<(script|style|noscript|template|svg|title|textarea|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>|<[!?][^>]*>|</?[a-zA-Z][^<>]*>|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_PARTS = frozenset("article aside body div footer form header main nav section ul ol table button select dialog figure".split())
_NAMED = frozenset("aside footer form header nav button select dialog".split())
_LAYOUT = re.compile(r"(?:^|-)(?:has|with|without|no)-")  # a class such as has-sidebar names the page's layout, not the part
#: Names around a text, and how many of them belong to the labelled main part or enclose it (None outside that part).
Around = tuple[tuple[str, ...], int | None]
_PLAIN: Around = ((), None)


def _tokens(html: str) -> Iterator[tuple[str, str, Around]]:
    """Texts and tags in order, each with what is around it."""
    parts: list[tuple[str, Around]] = []
    for token in _TOKEN.finditer(html):
        tag = token[3]
        around = parts[-1][1] if parts else _PLAIN
        if tag is None:
            if not token[0].startswith("<") or token[0] == "<":
                yield "", token[0], around
            else:
                yield "skipped", "", around
            continue
        tag = tag.lower()
        if tag in _PARTS:
            if token[2]:
                if any(name == tag for name, _ in parts):
                    while parts.pop()[0] != tag:
                        pass
            else:
                names, inside = around
                own = {w for found in _NAMES.findall(token[4]) for w in re.split(r"[\s_]+", "".join(found).lower()) if w and not _LAYOUT.search(w)}
                own |= {piece for w in own for piece in w.split("-")}
                if tag in _NAMED and not (tag == "header" and inside is not None):
                    own.add(tag)
                names += tuple(sorted(own.difference(names)))
                parts.append((tag, (names, len(names) if inside is None and tag in ("article", "main") else inside)))
        yield tag, "", around


def _is_labelled(html: str) -> bool:
    return len(re.findall(r"<(?:article|main)\b", html, re.I)) == 1


def count_names(html: str) -> Counter:
    """On a labelled page, how many words stand in parts of each name, within and outside the main part.

    A part within the main one that is known not to hold main text counts as outside.
    """
    counts: Counter = Counter()
    for tag, text, (names, inside) in _tokens(html):
        if not tag and (n := len(text.split())):
            main = {x for i, x in enumerate(names) if inside is not None and (i < inside or x not in SURROUNDINGS)}
            for name in set(names):
                counts[name, name in main] += n
    return counts


def weights_from(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Log odds, between -3 and 3, that words in a part of that name are main text."""
    total: Counter = Counter(counts)
    total.update({(name, False): PRIOR_WORDS for name in SURROUNDINGS})
    total.update({("header", False): PRIOR_WORDS})
    total.update({(name, True): PRIOR_WORDS for name in CONTENT})
    return {name: float(np.clip(np.log((total[name, True] + 1) / (total[name, False] + 1)), -3, 3)) for name in {n for n, _ in total}}


def main_text(html: str, weights: dict[str, float]) -> str:
    """The text of the best-scoring stretch, one line per block, without the surroundings that lie within it."""
    best = (0.0, 0, 0)
    score, first, pieces = 0.0, 0, []
    for tag, text, (names, inside) in _tokens(html):
        worst = min((weights.get(n, 0.0) for n in names), default=0.0)
        value = -TAG_COST if tag else len(text.split()) * (worst if worst < -0.5 else 1.0)
        if worst < -0.5 and inside is not None:
            value = 0.0  # what is set into the marked main part is left out, but doesn't end it
        pieces.append((tag, text if worst >= -0.5 else ""))
        if score <= 0:
            score, first = 0.0, len(pieces) - 1
        score += value
        if score > best[0]:
            best = (score, first, len(pieces))
    blocks = [""]
    for tag, text in pieces[best[1] : best[2]]:
        if not tag:
            blocks[-1] += unescape(text)
        elif tag == "br":
            blocks[-1] += " "
        elif tag not in _INLINE and tag != "skipped":
            blocks.append("")
    return "\n".join(line for line in (" ".join(b.split()) for b in blocks) if line)


def learn_weights(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Weights of part names, from at most ``sample_pages`` labelled pages."""
    labelled = pages.where(F.regexp_count("html", F.lit(r"(?i)<(?:article|main)\b")) == 1).select("page_id").distinct()
    sample = labelled.orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for html in batch["html"]:
                if html and _is_labelled(html):
                    counts.update(count_names(html))
        yield pd.DataFrame([(name, inside, n) for (name, inside), n in counts.items()], columns=["name", "inside", "n"])

    texts = pages.join(F.broadcast(sample), "page_id").select("html")
    found = texts.mapInPandas(run, "name string, inside boolean, n long").groupBy("name", "inside").agg(F.sum("n").alias("n")).collect()
    return weights_from({(r["name"], r["inside"]): r["n"] for r in found})


def extract_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``page_id``, ``url``, main ``text`` (empty if there is none) and its length ``n_chars`` of every page."""
    weights = learn_weights(pages.select("page_id", "html"), sample_pages)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda html: main_text(html or "", weights)).astype("object")

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    texts = pages.select("page_id", "url", F.pandas_udf(run, "string")(F.coalesce("html", F.lit(""))).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
