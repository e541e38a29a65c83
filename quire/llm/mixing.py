"""Mixing sources to target weights.

Every document draws a fixed number from a hash.  A source contributes its
documents a whole number of times, plus once more those whose draw lies below
the source's threshold.  Thresholds come from histograms of words by source
and hash bucket: only the bucket in which a budget runs out is split further,
so no document is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tables import read, staged

WORD = r"[^\x20\x09-\x0D]+"
#: Share weights, dealt to the sources in order and repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
_BITS, _DIGIT = 60, 12


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words of ``text``, 0 if null) and ``draw`` (a number fixed by id and text)."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "draw": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _BITS),
    })


def targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to ``sources (source, source_size, weight)``.

    The sum of all sizes is shared by weight.  No target exceeds
    ``max_repeats`` times its source's size; what is cut off is shared among
    the others by weight, until none is above.
    """
    cap = F.col("source_size") * float(max_repeats)
    share = 0.0
    while True:
        full = F.col("weight") * share >= cap
        left, weight = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
            F.sum(F.when(~full, F.col("weight"))).cast("double")).first()
        if not weight or left / weight <= share * (1 + 1e-12):
            break
        share = left / weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * share))


def thresholds(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds ``rounds`` and ``below`` to ``sources (source, source_size, target)``.

    A document of the source is taken ``rounds`` times, and once more if its
    ``draw`` is less than ``below``.  ``docs`` needs source, size and draw.
    """
    rounds = F.floor(F.try_divide("target", "source_size"))
    cuts = sources.withColumn("rounds", F.coalesce(rounds, F.lit(0))).withColumns({
        "budget": F.col("target") - F.col("rounds") * F.col("source_size"),
        "below": F.lit(0).cast("long")})
    for shift in range(_BITS - _DIGIT, -1, -_DIGIT):
        cut = cuts.select(F.col("source").alias("of"), "budget", "below").where("budget > 0")
        inside = docs.join(cut, F.col("source").eqNullSafe(F.col("of"))
                           & (F.shiftright("draw", shift + _DIGIT) == F.shiftright("below", shift + _DIGIT)))
        buckets = inside.groupBy("of", "budget", F.shiftright("draw", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("n"))
        before = F.sum("words").over(Window.partitionBy("of").orderBy("bucket")) - F.col("words")
        edge = (buckets.withColumn("before", before).where("before < budget").groupBy("of")
                .agg(F.max_by(F.struct("bucket", "before", "words", "n"), "bucket").alias("e")))
        cuts = staged(cuts.join(edge, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mix-cuts")
        last = shift == 0 or not cuts.where("e.n > 1").take(1)
        # one document is left in the bucket: it is taken if that comes nearer to the budget
        up = F.expr("CAST(2 * (budget - e.before) >= e.words AS LONG)") if last else F.lit(0)
        cuts = cuts.withColumns({
            "below": F.coalesce((F.col("e.bucket") + up) * (1 << shift), F.col("below")),
            "budget": F.coalesce(F.col("budget") - F.col("e.before"), F.col("budget"))}).drop("e")
        if last:
            break
    return cuts.drop("budget")


def take(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """``docs`` (with source, size, draw) and how many words the mix takes of each, repeats counted."""
    cuts = cuts.select("source_size", "target", *(F.col(x).alias(f"_{x}") for x in ("source", "rounds", "below")))
    times = F.col("_rounds") + (F.col("draw") < F.col("_below")).cast("long")
    return (docs.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("taken", F.col("size") * times).drop("_source", "_rounds", "_below"))


def source_cuts(narrow: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Sizes, targets and thresholds of the sources in ``narrow (source, size, draw)``.

    Weights are dealt to the sources in code point order, null last.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    return thresholds(narrow, targets(staged(sources.withColumn("weight", weight), "mix-sources")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``.

    ``docs`` needs doc_id, text and source.  A null source is a source of its
    own; an empty text has size 0 and is never taken; equal rows are taken
    alike.  Columns with the added names are replaced.
    """
    docs = sized(docs.drop("size", "draw", "source_size", "target", "taken"))
    narrow = staged(docs.select("source", "size", "draw"), "mix-draws")
    return take(docs, source_cuts(narrow, weights)).drop("draw")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when its source is mixed to its target."""
    docs = sized(read(spark, tables_dir, "documents").select("doc_id", "source", "text")).drop("text")
    docs = staged(docs, "mix-draws")
    return take(docs, source_cuts(docs)).drop("draw", "source")
