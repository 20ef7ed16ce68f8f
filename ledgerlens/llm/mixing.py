"""Mix sources to target weights.

Each source gets a share of the corpus's words by its weight, at most
``MAX_EPOCHS`` times what it holds.  It is read whole as often as its target
allows; the rest of the target is filled by weighted sampling without
replacement (Efraimidis and Spirakis): every document draws an exponential key
divided by its quality weight, and the smallest keys are taken until their words
add up.  The keys come from the document ids, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import number_rows
from ledgerlens.warehouse import shared_dir

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: A source is read so many times at most.
MAX_EPOCHS = 3
#: Slices of the key range that are summed before documents are ordered within them.
_SLICES = 4096


def word_count(text: Column) -> Column:
    """Pieces between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A simple quality weight: the share of letters and spaces among the characters, at least 0.01."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.greatest(F.lit(0.01), F.coalesce(1 - other / F.greatest(F.length(text), F.lit(1)), F.lit(0.01)))


def sampling_key(doc_id: Column, quality: Column, seed: int = 0) -> Column:
    """An exponential key with the quality weight as its rate: small keys are drawn first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.log(uniform) / quality


def sized_documents(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and sampling ``key`` of every document."""
    weight = letter_share(F.col("text")) if quality is None else F.greatest(quality, F.lit(1e-9))
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), sampling_key(F.col("doc_id"), weight).alias("key"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words.

    Targets add up to the words of all sources.  What a source cannot take is
    shared among the others by weight, until no target is above its limit.
    """
    shared_dir(sized.sparkSession)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered, _ = number_rows(totals, [F.col("source").asc_nulls_last()], "nth")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("nth") - 1) % len(weights) + 1).cast("int"))
    sources = numbered.select("source", "source_size", weight.cast("double").alias("weight"), (F.col("source_size") * max_epochs).alias("limit")).checkpoint()
    level = 0.0
    while True:
        full = F.col("limit") <= F.col("weight") * level
        row = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, F.col("limit")).otherwise(0)).alias("given"),
            F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).alias("open"),
        ).first()
        raised = (row["words"] - row["given"]) / row["open"] if row["open"] else level
        if raised <= level:
            break
        level = raised
    return sources.select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * level).alias("target"))


def _slice(key: Column) -> Column:
    return F.floor((1 - F.exp(-key)) * _SLICES)


def source_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``epochs``, and ``last_key``, up to which documents are taken once more.

    The last document is taken if at least half of it fits, so the words taken
    miss the target by half a document at most.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    slices = sized.groupBy("source", _slice(F.col("key")).alias("slice")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    cut = slices.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")) & (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    cut = cut.select("s.source", "slice", "before", "rest").checkpoint()
    inside = sized.alias("d").join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (_slice(F.col("key")) == F.col("slice")))
    upto = Window.partitionBy("c.source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fits = inside.select("c.source", "slice", "key", (F.col("before") + F.sum("size").over(upto) - F.col("size") / 2 <= F.col("rest")).alias("fits"))
    last = fits.groupBy("source", "slice").agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("key"))), -F.log(1 - F.col("slice") / _SLICES) - 1e-12).alias("last_key"))
    found = plan.alias("p").join(last.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")), "left")
    return found.select("p.source", "source_size", "target", "epochs", F.coalesce("last_key", F.lit(-1.0)).alias("last_key")).checkpoint()


def _copies(key: Column) -> Column:
    """How often a document is taken: in every whole epoch, and once more if its key is small enough."""
    return F.col("p.epochs") + (key <= F.col("p.last_key")).cast("int")


def mix_report(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words, repeats counted."""
    shared_dir(docs.sparkSession)
    sized = sized_documents(docs, quality).checkpoint()
    plan = source_plan(sized, source_targets(sized))
    rows = sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return rows.select("doc_id", "size", "source_size", "target", (_copies(F.col("key")) * F.col("size")).alias("taken"))


def mix(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """The mixed documents with all their columns: each stands there as often as the mix takes it."""
    shared_dir(docs.sparkSession)
    sized = sized_documents(docs, quality).checkpoint()
    plan = source_plan(sized, source_targets(sized))
    weight = letter_share(F.col("text")) if quality is None else F.greatest(quality, F.lit(1e-9))
    packed = docs.select(F.struct(*docs.columns).alias("doc"), sampling_key(F.col("doc_id"), weight).alias("key"))
    rows = packed.join(plan.alias("p"), F.col("doc.source").eqNullSafe(F.col("p.source")))
    copies = F.array_repeat(F.lit(0), _copies(F.col("key")).cast("int"))
    return rows.select("doc", F.explode(copies).alias("copy")).select("doc.*")
