"""Removing lines that stand on many sites.

A line is boilerplate if it occurs on ``min_sites`` different sites or more.
Sites are counted by HyperLogLog sketches, one per line hash: sketches of any
size merge, so a line on a billion pages costs no more than its sketch, and
every task combines its own lines before anything is shuffled.  Sketches
settle all lines clearly below or above the threshold; lines whose estimate
lies within its error of the threshold get an exact count of distinct sites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.tables import stored

#: Sketches have 2^LG_K registers; their relative error is about 1.04 / sqrt(2^LG_K).
LG_K = 9
#: Standard errors around the threshold within which sites are counted exactly.
MARGIN = 4.0
#: Characters that do not count at either end of a line.
WHITE_SPACE = " \t\r\v\f\u00a0\u2003\u3000\ufeff"


def _lines(docs: DataFrame) -> Column:
    """Hash of each line without its outer white space; NULL for blank lines."""
    bare = F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(bare, lambda line: F.when(line != "", F.xxhash64(line)))


def boilerplate_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """``line, n_sites`` of the line hashes found on ``min_sites`` sites or more.

    ``n_sites`` is exact near the threshold and the sketch's estimate above.
    """
    lines = (docs.filter("source IS NOT NULL").select("source", F.explode(F.array_distinct(_lines(docs))).alias("line"))
             .filter("line IS NOT NULL"))
    error = MARGIN * 1.04 / math.sqrt(2**LG_K)
    sketched = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(LG_K))).alias("_about"))
    spread = stored(sketched.filter(F.col("_about") >= min_sites * (1 - error)), "line-sites")
    near = spread.filter(F.col("_about") <= min_sites * (1 + error)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n_sites"))
             .filter(F.col("n_sites") >= min_sites))
    clear = spread.filter(F.col("_about") > min_sites * (1 + error))
    return clear.select("line", F.col("_about").alias("n_sites")).unionByName(exact)


def remove_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Texts without boilerplate lines; one row per input row: ``doc_id, n_lines, n_removed, text``.

    ``source`` names the site; rows without one count for no site but lose
    boilerplate like all others.  Lines are compared without outer white
    space, and blank lines always stay.  NULL text stays NULL with no lines;
    repeated rows are treated alike; other columns are ignored.
    """
    docs = docs.select("doc_id", "source", "text")
    key = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")]
    places = (docs.select(*key, F.posexplode(_lines(docs)).alias("_at", "line"))
              .join(boilerplate_lines(docs, min_sites), "line", "left_semi")
              .groupBy("_id", "_text").agg(F.collect_set("_at").alias("_places")))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains(F.col("_places"), i))
    return (docs.join(places, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_text")),
                      "left")
            .select("doc_id", F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("_places"), F.lit(0)).alias("n_removed"),
                    F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")))
