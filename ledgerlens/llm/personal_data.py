"""Find personal data: by patterns first, then by the contexts in which it stands.

Strict patterns find e-mail and IP addresses, card and phone numbers.  These
seeds show which words stand around each kind.  Such contexts and the values seen
in them form a graph whose scores are passed back and forth: a context is good
for a kind if its values are of that kind, and a value is likely of a kind if its
contexts are good for it.  Loosely written values (a phone number without its
plus sign, an address with "at" in words) in good contexts are found that way.

All steps are column expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.warehouse import output_dir, shared_dir

KINDS = ("email", "ip", "card", "phone")
#: Strict patterns.  Lookbehinds and possessive quantifiers keep them linear on long texts.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loosely written values: digits with separators, and addresses with their signs in words.
LOOSE = r"(?<![\w+])\(?[0-9][\x20().0-9-]{5,24}[0-9](?!\w)|(?<!\w)[A-Za-z0-9._%+-]{1,64}\x20?[(\[]?(?:at|AT)[)\]]\x20?[A-Za-z0-9-]{1,64}(?:\x20?[(\[](?:dot|DOT)[)\]]\x20?[A-Za-z0-9-]{1,64}|\.[A-Za-z0-9-]{1,64}){1,8}"
#: Distinct seeds that a context needs, rounds of scoring, and the score from which a loose value counts.
MIN_SEEDS, ROUNDS, ACCEPT = 3, 3, 0.7

#: Numbers that are merged at a time, characters of a piece of text, and a place after all texts.
_BLOCK, _PAGE, _FAR = 128, 1024, 2**31 - 1
_SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, merge: Callable[[Column, Column], Column], start: int) -> Column:
    """For each of the whole numbers in ``values``, all up to it merged.

    Arrays can't grow in place, so the results are gathered in blocks, each going on
    from the last one's end: long arrays take little more than linear time.
    """

    def block(done: Column, i: Column, numbers: Column) -> Column:
        last = F.slice(F.element_at(done, -1), F.lit(-1), F.lit(1))
        part = F.slice(numbers, i * _BLOCK + 1, F.lit(_BLOCK))
        return F.concat(done, F.array(F.aggregate(part, last, lambda upto, x: F.concat(upto, F.array(merge(F.element_at(upto, -1), x))))))

    def whole(numbers: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor(F.size(numbers) / _BLOCK).cast("int"))
        blocks = F.aggregate(places, F.array(F.array(F.lit(start).cast("int"))), lambda done, i: block(done, i, numbers))
        # Every block begins with the end of the one before it; the first holds the start alone.
        return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(places)), lambda part: F.slice(part, F.lit(2), F.lit(_BLOCK))))

    return _once(values, whole)


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost matches as ``kind``, ``start``, ``end`` (code points, end exclusive) and ``value``.

    Positions come from the lengths of the matches and of the text between them.
    """

    def spans(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        ends = running(F.zip_with(between, found, lambda gap, value: F.length(gap) + F.length(value)), lambda a, b: a + b, 0)
        span = lambda value, end: F.struct(F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"))
        return F.when(F.size(found) > 0, F.zip_with(found, ends, span)).otherwise(F.array().cast(_SPANS))

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of the ``others``, by start."""
    placed = lambda some, own: F.transform(some, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s.alias("span")))

    def free(both: Column) -> Column:
        other = lambda value, none: F.transform(both, lambda x: F.when(x["own"] == 0, value(x["span"])).otherwise(F.lit(none)))
        reached = running(other(lambda s: s["end"], 0), F.greatest, 0)
        following = F.reverse(running(F.reverse(other(lambda s: s["start"], _FAR)), F.least, _FAR))
        bounds = F.arrays_zip(both.alias("x"), reached.alias("reached"), following.alias("following"))
        clear = lambda b: (b["x"]["own"] == 1) & (b["reached"] <= b["x"]["start"]) & (b["following"] >= b["x"]["span"]["end"])
        return F.transform(F.filter(bounds, clear), lambda b: b["x"]["span"])

    together = _once(F.array_sort(F.concat(placed(others, 0), placed(spans, 1))), free)
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), together).otherwise(spans)


def _strict(text: Column, place: int, kind: str) -> Column:
    return F.filter(matches(text, STRICT[kind], place), lambda span: _valid(kind, span["value"]))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by kind and start, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def _contexts(pages: Column, span: Column) -> Column:
    """The words around a span: the one before it, the two before it, and its neighbours.

    ``pages`` is the text in pieces of ``_PAGE`` characters, so that a place far into a long text is near.
    """

    def part(start: Column, size: Column) -> Column:
        page = F.floor(start / _PAGE).cast("int")
        near = F.concat(*(F.coalesce(F.get(pages, page + i), F.lit("")) for i in (0, 1)))
        return F.lower(F.substring(near, start - page * _PAGE + 1, size))

    begin = F.greatest(span["start"] - 60, F.lit(0))
    before, after = part(begin, span["start"] - begin), part(span["end"], F.lit(40))
    one, two = F.regexp_extract(before, r"(\S+)\s*$", 1), F.regexp_extract(before, r"(\S+\s+\S+)\s*$", 1)
    following = F.regexp_extract(after, r"^\s*(\S+)", 1)
    return F.array(F.concat(F.lit("1 "), one), F.concat(F.lit("2 "), two), F.concat(F.lit("n "), one, F.lit(" _ "), following))


def discovered(seen: DataFrame) -> DataFrame:
    """Loose values that their contexts give a kind: ``row``, ``start``, ``end``, ``kind``.

    ``seen`` has one row per value and context: ``row``, ``start``, ``end``,
    ``value``, ``context`` and ``kind``, which is -1 for loose values.
    """
    edges = seen.groupBy("context", "value", "kind").agg(F.count("*").alias("n")).checkpoint()
    values = edges.select("value", "kind").distinct()
    score = lambda k: F.when(F.col("kind") == k, 1.0).otherwise(0.0)
    values = values.select("value", "kind", F.array(*(score(k) for k in range(len(KINDS)))).alias("scores")).checkpoint()
    for _ in range(ROUNDS):
        means = [F.avg(F.col("scores")[k]) for k in range(len(KINDS))]
        contexts = edges.join(values, ["value", "kind"]).groupBy("context").agg(F.array(*means).alias("good"), F.count_if(F.col("kind") >= 0).alias("seeds"))
        contexts = contexts.where(F.col("seeds") >= MIN_SEEDS).checkpoint()
        best = [F.max(F.col("good")[k]) for k in range(len(KINDS))]
        loose = edges.where("kind < 0").join(contexts, "context").groupBy("value", "kind").agg(F.array(*best).alias("scores"))
        values = values.where("kind >= 0").union(loose).checkpoint()
    top = F.array_max("scores")
    sure = values.where((F.col("kind") < 0) & (top >= ACCEPT)).select("value", (F.array_position("scores", top) - 1).cast("int").alias("found")).checkpoint()
    return seen.where("kind < 0").join(sure, "value").select("row", "start", "end", F.col("found").alias("kind")).distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document, what the strict patterns find and all spans.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the strict patterns'
    spans, and ``base_sha256`` is the SHA-256 of their list; ``spans`` lists these
    and the discovered ones, each as ``kind:start:end``.  NULL text is empty.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    out = output_dir(spark, "personal_data")
    text = F.col("text")
    strict = [_strict(text, i, kind) for i, kind in enumerate(KINDS)]
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", "text", F.concat(*strict).alias("base"), matches(text, LOOSE, -1).alias("loose"))
    dated = F.filter("loose", lambda s: ~s["value"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
    spans = F.concat("base", _once(dated, lambda loose: apart(loose, F.col("base"))))
    pages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PAGE}}}"), F.lit(0))
    near = lambda some: _once(pages, lambda parts: F.transform(some, lambda s: F.struct(s.alias("span"), _contexts(parts, s).alias("contexts"))))
    around = _once(spans, lambda some: F.when(F.size(some) > 0, near(some)))
    found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "base", around.alias("around")).write.parquet(f"{out}/found")
    stored = spark.read.parquet(f"{out}/found")
    seen = stored.select("row", F.explode("around").alias("x")).select("row", "x.span.*", F.explode("x.contexts").alias("context"))
    extra = discovered(seen).groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", F.lit("").alias("value"))).alias("extra"))
    rows = stored.select("row", "doc_id", "base").join(extra, "row", "left")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return rows.select(
        "doc_id",
        *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", F.coalesce("extra", F.array().cast(_SPANS)))).alias("spans"),
    )
