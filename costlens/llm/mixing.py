"""Mixing sources to target weights by hash thresholds.

Every source gets a budget of words.  A document's 64-bit hash places it on
a line; a source takes the documents below a threshold on that line, chosen
so that their words add up to its budget.  The threshold is found without a
sort: words are summed per source and hash bucket, the bucket in which the
budget runs out is split into finer buckets, and so on.  Each level looks
only at the documents of the boundary bucket, so the first level is the only
one that reads all sizes.  A larger budget moves the threshold up and keeps
everything taken before.

Budgets beyond a source's size take whole copies first and the hash decides
who gets one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Hash bits that one level of histograms resolves, and the number of levels.
#: After the last level a boundary bucket is 2^-48 of a source: single documents.
LEVEL_BITS = 12
LEVELS = 4


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Word budget of each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point
    order, NULL last, weigh ``weights``, repeating.  Together they get
    ``share`` times all words in proportion to weight, but none more than
    ``most`` times its size; what is cut off goes to the others by weight.
    Sources reach their cap in the order of cap / weight, so one running sum
    in that order gives the common level at which the budget is spent.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]),
                   ((F.row_number().over(by_name) - 1) % len(weights)).cast("int"))
    ranked = (sizes.withColumn("_weight", weight)
              .withColumn("_cap", F.col("source_size") * F.lit(float(most))))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levelled = (ranked
                .withColumn("_total", F.sum("source_size").over(all_rows) * F.lit(float(share)))
                .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                            / F.sum("_weight").over(onwards))
                .withColumn("_free", F.col("_level") * F.col("_weight") <= F.col("_cap"))
                # the level that holds is the one of the first source it leaves below its cap
                .withColumn("_level", F.min(F.when(F.col("_free"), F.struct(
                    (F.col("_cap") / F.col("_weight")).alias("at"), F.col("_level").alias("level"))))
                    .over(all_rows)["level"]))
    target = F.least(F.col("_cap"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap")))
    return levelled.select("source", "source_size", target.alias("target"))


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned("_hash", 64 - LEVEL_BITS * (level + 1)).bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))


def source_cuts(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Copies and hash threshold of each source: one row per source.

    ``sized`` has ``source, size, _hash``.  ``_whole`` copies go to every
    document; ``_cut0``, ``_cut1``, ... are the buckets in which the rest of
    the budget runs out, level by level; ``_left`` of the ``_last`` words in
    the last of them are still to take.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(
        source_targets(per_source, weights, share, most)
        .withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(F.lit(0)).cast("int"))
        .withColumn("_left", F.col("target") - F.col("_whole") * F.col("source_size"))
        .withColumnRenamed("source", "_source"), "mixing-targets")
    boundary, left = sized, plan.select("_source", "_left")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    for level in range(LEVELS):
        sums = boundary.groupBy("source", _bucket(level).alias("_bucket")).agg(F.sum("size").alias("_words"))
        upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_bucket"))
        cuts = stored(
            sums.withColumn("_upto", upto).join(left, same_source)
            .groupBy("_source", "_left")
            .agg(F.min(F.when(F.col("_upto") > F.col("_left"), F.struct("_bucket", "_upto", "_words"))).alias("_at"))
            .select(F.col("_source").alias("_s"), F.col("_at._bucket").alias(f"_cut{level}"),
                    (F.col("_left") - F.col("_at._upto") + F.col("_at._words")).alias("_left"),
                    F.col("_at._words").alias("_last")), "mixing-cuts")
        plan = plan.drop("_left", "_last").join(cuts, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")
        left = cuts.select(F.col("_s").alias("_source"), "_left", f"_cut{level}")
        boundary = (boundary.join(left, same_source & (_bucket(level) == F.col(f"_cut{level}")))
                    .select("source", "size", "_hash"))
        left = left.drop(f"_cut{level}")
    return stored(plan, "mixing-plan")


def _copies(most: float) -> Column:
    """Copies a document gets, from its ``_hash`` and its source's row of :func:`source_cuts`."""
    # a document still on the boundary after the last level is taken if that brings the source nearer to its target
    below = F.col("_left") * 2 > F.col("_last")
    for level in reversed(range(LEVELS)):
        cut = F.col(f"_cut{level}")
        below = (F.when(cut.isNull() | (_bucket(level) < cut), F.lit(True))
                 .when(_bucket(level) > cut, F.lit(False)).otherwise(below))
    return (F.col("_whole") + F.when(below & (F.col("_whole") + 1 <= F.lit(most)), 1).otherwise(0)).cast("int")


def _sized(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.xxhash64("doc_id").alias("_hash")), "mixing-sizes")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: ``doc_id, size, source_size, target, taken,
    copies``; ``taken = size * copies``.  The words taken from a source differ
    from its target by at most half of one document.

    NULL text has size 0; NULL is a source of its own; rows with the same
    ``doc_id`` (or NULL ids) share a hash and so a decision; an empty table
    gives no rows.  Other columns of ``docs`` are ignored.
    """
    sized = _sized(docs)
    return (sized.join(source_cuts(sized, weights, share, most), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", _copies(most))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                    most: float = 2.0) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``.

    Only the row per source meets the documents, so texts are never shuffled.
    """
    cuts = source_cuts(_sized(docs), weights, share, most)
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_doc"),
                      docs["source"].alias("_from"), F.xxhash64(docs["doc_id"]).alias("_hash"))
    return (row.join(cuts, F.col("_from").eqNullSafe(F.col("_source")))
            .withColumn("_copies", _copies(most)).filter("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select("_doc.*"))
