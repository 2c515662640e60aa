"""Quality rules with cutoffs that bound how many good documents they reject.

A rule rejects documents whose measure (symbols per word, share of repeated
words, ...) lies above a cutoff.  Cutoffs come from documents labelled good.
All rules tighten together, in one fixed sequence of steps from lenient to
strict: for every stratum (language) the strictest step is kept for which the
exact binomial tail shows that the rules together reject no more good
documents than allowed.

Languages with too few labels to show that, or with none, form one stratum.
If they are too few even together, the next larger languages join them.  Only
if the labels of all languages do not suffice, no rule rejects anything.

The guarantee: with probability ``confidence``, in every stratum at once, the
rules together reject at most ``max_rejection`` of the good documents.  The
error is split evenly over the strata (Bonferroni); within a stratum the steps
are tested in their order up to the first failure, which costs no further
correction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.tables import stored

SPACE = " \t\n\x0b\f\r"
WORD_CHAR = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEAT_PCT = 50

#: Measures that rules compare with a cutoff; more is worse.
RULES = ("symbol_share", "dup_line_share", "repeat_share", "capital_share", "long_words")
#: Each measure's cutoff at the first step, and what is unusual for prose.  Step by step all cutoffs fall by constant
#: factors from the first to the second, and on beyond it.
RANGES = {"symbol_share": (10.0, 0.1), "dup_line_share": (1.0, 0.3), "repeat_share": (1.0, 0.3),
          "capital_share": (1.0, 0.3), "long_words": (1000.0, 10.0)}
STEPS = 60
CUTOFFS = {r: [first * (usual / first) ** (i / 40) for i in range(STEPS)] for r, (first, usual) in RANGES.items()}


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the word counts and rule measures of ``text`` to ``docs``, which must not hold such columns.

    Everything is an expression on the document's own row.  Equal three-word
    windows are found by sorting their 64-bit hashes within the document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.trim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR))
    windows = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - 3),
        lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"),
                           i.alias("at"))))
    repeated = F.sort_array(F.transform(
        F.filter("_windows", lambda w, i: (F.get("_windows", i - 1)["h"] == w["h"])
                 | (F.get("_windows", i + 1)["h"] == w["h"])), lambda w: w["at"]))
    covered = F.aggregate(
        repeated, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")),
        lambda acc: acc["n"])
    per_word = lambda n: F.col(n) / F.greatest(F.col("n_words"), F.lit(1))
    return (docs.withColumn("_words", words).withColumn("_lines", lines)
            .withColumn("n_words", F.size("_words").cast("bigint"))
            .withColumn("_windows", F.when(F.col("n_words") >= 3, windows))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("bigint"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOL)).cast("bigint"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words")))
            .withColumn("symbol_share", per_word("n_symbols"))
            .withColumn("dup_line_share", F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)))
            .withColumn("repeat_share", per_word("n_repeat_words"))
            .withColumn("capital_share", F.regexp_count(text, F.lit(r"\p{Lu}"))
                        / F.greatest(F.col("word_chars"), F.lit(1)))
            .withColumn("long_words", per_word("word_chars"))
            .drop("_words", "_lines", "_windows"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) of a binomial(n, p) variable; 1 where k >= n * p, which never certifies anything.

    The terms are added as logarithms, so that large n do not underflow.
    """
    def add(acc, i):
        term = acc["term"] + F.log((n - i + 1) / i * F.lit(p / (1 - p)))
        return F.struct(term.alias("term"), (F.greatest(acc["sum"], term) + F.log1p(
            F.exp(-F.abs(acc["sum"] - term)))).alias("sum"))

    first = n * F.log1p(F.lit(-p))
    total = F.aggregate(F.sequence(F.lit(1).cast("bigint"), k), F.struct(first.alias("term"), first.alias("sum")),
                        add, lambda acc: F.exp(acc["sum"]))
    return F.when(k >= n * p, F.lit(1.0)).when(k == 0, F.exp(first)).otherwise(total)


def rule_cutoffs(good: DataFrame, langs: DataFrame, max_rejection: float, confidence: float) -> DataFrame:
    """Cutoffs per language: ``_stratum`` and a column per rule, NULL where none is certified.

    ``good`` has ``lang`` and the measures of documents labelled good,
    ``langs`` the ``lang`` of every language that needs cutoffs.
    """
    # the first step at which any rule rejects the document
    rejected_at = F.least(*[sum((F.col(r) <= c).cast("int") for c in CUTOFFS[r]) for r in RULES])
    counts = (good.select("lang", rejected_at.alias("at"), F.lit(1).alias("one"))
              .unionByName(langs.select("lang", F.lit(STEPS).alias("at"), F.lit(0).alias("one")))
              .groupBy("lang").agg(F.sum("one").alias("n"), F.array(*[
                  F.sum(F.when(F.col("at") <= i, F.col("one")).otherwise(0)) for i in range(STEPS)]).alias("k")))
    # labels that certify a step without any rejection; smaller languages share a stratum until they have as many
    error = (1 - confidence) / F.greatest(F.count(F.when(F.col("n") > 0, 1)).over(Window.partitionBy()), F.lit(1))
    smaller = F.sum("n").over(Window.partitionBy().orderBy("n", "lang").rowsBetween(Window.unboundedPreceding, -1))
    strata = (counts.withColumn("error", error)
              .withColumn("pooled", F.coalesce(smaller, F.lit(0)) < F.log("error") / math.log1p(-max_rejection))
              .select("lang", "n", "error", "pooled", F.posexplode("k").alias("step", "k")))
    stratum = Window.partitionBy("step", "pooled", F.when(~F.col("pooled"), F.col("lang")))
    in_order = Window.partitionBy("lang").orderBy("step")
    return (strata.withColumn("n", F.sum("n").over(stratum)).withColumn("k", F.sum("k").over(stratum))
            .withColumn("ok", binomial_tail(F.col("k"), F.col("n"), max_rejection) <= F.col("error"))
            .withColumn("ok", F.min("ok").over(in_order))
            .groupBy(F.col("lang").alias("_stratum")).agg(F.max(F.when(F.col("ok"), F.col("step"))).alias("step"))
            .select("_stratum", *[F.get(F.array(*map(F.lit, CUTOFFS[r])), F.col("step")).alias(f"_{r}")
                                  for r in RULES]))


def _judged(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept``."""
    failed = F.array_compact(F.array(*[F.when(F.col(r) > F.col(f"_{r}"), F.lit(r)) for r in RULES]))
    return (measured.join(cutoffs, F.col("lang").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def _cutoffs(measured: DataFrame, labels: DataFrame, max_rejection: float, confidence: float) -> DataFrame:
    good = labels.filter("quality = 1").select(F.col("doc_id").alias("_id")).distinct()
    return stored(rule_cutoffs(measured.join(good, F.col("doc_id") == F.col("_id")),
                               measured.select("lang").distinct(), max_rejection, confidence), "quality-cutoffs")


def quality_rules(docs: DataFrame, labels: DataFrame, max_rejection: float = 0.01,
                  confidence: float = 0.95) -> DataFrame:
    """Counts, measures and verdict of every document; one row per input row.

    ``docs`` needs ``doc_id, text, lang``; ``labels`` needs ``doc_id, quality``.
    NULL or empty text has no words and fails the base rule.  NULL counts as a
    language.  Repeated rows are judged alike.  Without labels only
    the base rule rejects.  Other columns are ignored.
    """
    measured = stored(with_measures(docs.select("doc_id", "text", "lang")).drop("text"), "quality-measures")
    return (_judged(measured, _cutoffs(measured, labels, max_rejection, confidence))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "failed_rules", *RULES))


def good_documents(docs: DataFrame, labels: DataFrame, max_rejection: float = 0.01,
                   confidence: float = 0.95) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_rules` keeps, with their columns."""
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_doc"), docs["doc_id"], docs["text"],
                      docs["lang"])
    # stored, as a filter on the verdict would otherwise repeat every expression behind it
    measured = stored(with_measures(row).drop("text"), "quality-documents")
    cutoffs = _cutoffs(measured, labels, max_rejection, confidence)
    return _judged(measured, cutoffs).filter("kept").select("_doc.*")
