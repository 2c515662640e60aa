"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: lower case, accents removed, look-alike letters of
other scripts and digits that stand for letters replaced.  One automaton then
finds all lexicon terms and exception phrases in a single pass.  A term
counts if it stands as a word of its own and no exception phrase covers it.
The weights of the terms found, divided by the logarithm of the text's
length, give the toxicity measure; a logistic curve turns it into a score.

Terms, exceptions and curve are learned from labelled documents.  A word
becomes a term if it is clearly more frequent in toxic documents and appears
there in many different contexts, so that copies of one text do not teach
their vocabulary.  A two-word phrase around a term becomes an exception if it
is at home in harmless documents.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.tables import stored

#: Terms known before any label is seen, with the log-odds they add.
SEED_TERMS = dict.fromkeys(
    ["idiot", "idiots", "moron", "morons", "imbecile", "stupid", "dumbass", "loser", "losers", "scumbag", "scum",
     "worthless", "pathetic", "disgusting", "asshole", "bastard", "bitch", "retard"], 3.0)
#: Harmless phrases around such words.
SEED_EXCEPTIONS = ("stupid question", "worthless stock", "loser bracket", "pathetic fallacy")

#: Labelled documents that the lexicon and the curve are fitted on at most.
FIT_DOCUMENTS = 10_000
#: Different preceding words that a learned term needs in toxic documents.
MIN_CONTEXTS = 5
#: Lower bound, in standard errors and log-odds, that a learned term must pass.
CERTAINTY, MIN_LOG_ODDS = 2.0, 1.5

#: Letters of other scripts that look like Latin ones, and digits and signs used in their place.  As 1 may
#: stand for i or l, these three are one letter, in texts and in the lexicon alike.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝкмтвнαεορτυνικ013457@$l", "aeopcyxijsdhqwkmtbhaeoptuvikoieastasi"))


def _folding() -> dict[int, str]:
    table = {}
    for code in range(0x80, 0x250):
        plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c))
        if len(plain) == 1 and plain.isascii():
            table[code] = plain
    return table | {ord(k): v for k, v in LOOK_ALIKES.items()}


FOLDING = _folding()


def fold(text: str) -> str:
    """Text with one spelling for letters that look alike; its length does not change."""
    folded = text.lower().translate(FOLDING)
    return folded if len(folded) == len(text) else text.translate(FOLDING).lower()


class Lexicon:
    """Automaton over weighted terms and exception phrases."""

    def __init__(self, terms: dict[str, float], exceptions: tuple[str, ...] = ()):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for term, weight in terms.items():
            self.automaton.add_word(fold(term), (len(term), weight))
        for phrase in exceptions:
            self.automaton.add_word(fold(phrase), (len(phrase), None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, float]]:
        """``(start, end, weight)`` of the terms that count, in ``text`` after folding."""
        if not len(self.automaton):
            return []
        terms, excused = [], []
        for last, (size, weight) in self.automaton.iter(text):
            start, end = last + 1 - size, last + 1
            if (start and text[start - 1].isalnum()) or text[end:end + 1].isalnum():
                continue
            if weight is None:
                excused.append((start, end))
            else:
                terms.append((start, end, weight))
        # how far the phrases reach that start at or before each start
        excused.sort()
        starts, reach = [a for a, _ in excused], list(accumulate((b for _, b in excused), max))
        return [t for t in terms if not (i := bisect_right(starts, t[0])) or reach[i - 1] < t[1]]

    def measure(self, text: str | None) -> float:
        """Weight of the terms found over the logarithm of the text's length in words."""
        folded = fold(text or "")
        found = self.matches(folded)
        return sum(w for *_, w in found) / math.log(math.e + folded.count(" ")) if found else 0.0


def learn_terms(labelled: DataFrame) -> tuple[dict[str, float], tuple[str, ...]]:
    """Weighted terms and exception phrases from ``text, toxic``.

    Words are counted in Spark; all terms and phrases that pass the bounds come
    back.  Their number is limited by the sample of labelled texts alone.
    """
    folds = {chr(k): v for k, v in FOLDING.items()}
    folded = F.translate(F.lower("text"), "".join(folds), "".join(folds.values()))
    words = F.filter(F.split(folded, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    used = (labelled.select("toxic", words.alias("w"))
            .select("toxic", F.posexplode(F.transform(
                "w", lambda w, i: F.struct(w.alias("word"), F.get("w", i - 1).alias("prev"),
                                           F.get("w", i + 1).alias("next")))))
            .select("toxic", "col.*"))
    # a word counts once for each word it follows, so repeats of a passage count once
    contexts = used.groupBy("word", "prev").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("_min"))
    both = F.struct(F.sum("toxic").alias("bad"), F.sum(1 - F.col("_min")).alias("good"))
    counts = stored(contexts.groupBy("word").agg(both.alias("t")).select("word", "t.*"), "toxicity-words")
    total = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    if not total["bad"] or not total["good"]:
        return dict(SEED_TERMS), SEED_EXCEPTIONS
    log_odds = (F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5))
                - math.log((total["bad"] + 1) / (total["good"] + 1)))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    terms = (counts.filter((F.col("bad") >= MIN_CONTEXTS) & (F.length("word") > 2))
             .withColumn("weight", log_odds)
             .filter(log_odds - CERTAINTY * error > MIN_LOG_ODDS))
    learned = {r["word"]: min(r["weight"], 6.0) for r in terms.select("word", "weight").collect()}
    lexicon = {fold(t): w for t, w in SEED_TERMS.items()} | learned
    near = used.filter(F.col("word").isin(list(lexicon)))
    phrases = (near.select("toxic", F.explode(F.array(F.concat_ws(" ", "prev", "word"),
                                                      F.concat_ws(" ", "word", "next"))).alias("phrase"))
               .filter(F.col("phrase").contains(" "))
               .groupBy("phrase").agg(F.sum(1 - F.col("toxic")).alias("good"), F.sum("toxic").alias("bad"))
               .filter((F.col("good") >= MIN_CONTEXTS) & (F.col("good") > 9 * F.col("bad"))))
    return lexicon, SEED_EXCEPTIONS + tuple(r["phrase"] for r in phrases.collect())


def fit_curve(measures: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton steps with a weak pull to (4, -3)."""
    x = np.stack([measures, np.ones(len(measures))], 1)
    prior, pull = np.array([4.0, -3.0]), np.array([0.01, 0.5])
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - toxic) + pull * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), gradient)
        w -= np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def _measures(docs: DataFrame, lexicon: Lexicon, columns: list[str]) -> DataFrame:
    def run(batches):
        for batch in batches:
            values = [lexicon.measure(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(values, pa.float64())],
                                             [*columns, "measure"])

    schema = docs.select(*columns, F.lit(0.0).alias("measure")).schema
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(run, schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score of every document; one row per input row: ``doc_id, held_out, score, predicted, measure``.

    ``labels`` has ``doc_id, toxic``.  Documents whose crc32 of the id is a
    multiple of ``folds`` are held out: their labels are never read.  Of the
    others, at most about ``FIT_DOCUMENTS`` are used, chosen by hash.  NULL
    and empty texts have measure 0.  Without labels the seed lexicon and a
    default curve apply.
    """
    def in_fold_0(doc_id):
        return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))

    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_id"), "toxic")
    known = known.filter(~in_fold_0(F.col("_id"))).groupBy("_id").agg(F.max("toxic").alias("toxic"))
    parts = 1_000_000
    share = int(parts * min(1.0, FIT_DOCUMENTS / max(known.count(), 1)))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share
    labelled = stored(docs.select("doc_id", "text").filter(chosen & ~in_fold_0(F.col("doc_id")))
                      .join(known, F.col("doc_id") == F.col("_id")).select("text", "toxic"), "toxicity-labelled")
    terms, exceptions = learn_terms(labelled)
    lexicon = Lexicon(terms, exceptions)
    sample: pd.DataFrame = _measures(labelled, lexicon, ["toxic"]).toPandas()
    slope, offset = fit_curve(sample["measure"].to_numpy(float), sample["toxic"].to_numpy(float))
    score = 1 / (1 + F.exp(-(F.lit(slope) * F.col("measure") + F.lit(offset))))
    return (_measures(docs, lexicon, ["doc_id"])
            .select("doc_id", in_fold_0(F.col("doc_id")).alias("held_out"), score.alias("score"),
                    (score >= 0.5).cast("int").alias("predicted"), "measure"))
