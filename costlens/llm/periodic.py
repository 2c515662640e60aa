"""Word sequences repeated back to back, found in an enhanced suffix array.

The array holds the suffixes in order, the place of each (the inverse) and the
length of the prefix that neighbours share.  An interval of suffixes that share
exactly ``depth`` words is a branching word sequence.  Where it stands twice in
a row, the suffixes ``depth`` apart both lie in the interval, which the inverse
tells in one step; only suffixes outside the interval's largest child are
tried, so the work stays near linear.  Each hit is the last square of a run:
rotated to the left as long as the words match, it gives the whole run, and
hits of one run merge.

All steps work on the flat arrays of many texts at once; no tree is built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.arrays import NOT_SPACE, span_hashes, spaced_words, text_slices

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the suffixes, place of each, and the words that each shares with the one before it.

    ``words`` are numbers from 0; sorted by prefix doubling.  The end of the
    array sorts before every word.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    value = words[order]
    first = np.maximum.accumulate(np.where(np.append(True, value[1:] != value[:-1]), np.arange(n), 0))
    place = np.empty(n, np.int64)
    place[order] = first
    levels, length = [place.astype(np.int32)], 1
    live = np.flatnonzero(np.bincount(first, minlength=n)[first] > 1)  # places whose suffixes are not told apart yet
    while len(live):
        at = order[live]
        after = np.where(at + length < n, place[np.minimum(at + length, n - 1)] + 1, 0)
        group = place[at]
        moved = np.lexsort((after, group))
        at, after, group = at[moved], after[moved], group[moved]
        order[live] = at
        new = np.append(True, (group[1:] != group[:-1]) | (after[1:] != after[:-1]))
        heads = live[np.maximum.accumulate(np.where(new, np.arange(len(live)), 0))]
        place[at] = heads
        levels.append(place.astype(np.int32))
        live = live[np.bincount(heads, minlength=n)[heads] > 1]
        length *= 2
    shared = np.zeros(n, np.int64)
    row = np.arange(1, n)
    row = row[levels[0][order[row]] == levels[0][order[row - 1]]]
    for k in range(len(levels) - 1, -1, -1):
        x, y = order[row] + shared[row], order[row - 1] + shared[row]
        inside = np.maximum(x, y) < n
        same = np.zeros(len(row), bool)
        same[inside] = levels[k][x[inside]] == levels[k][y[inside]]
        shared[row[same]] += 1 << k
    return order, place, shared


def _nearest_below(value: np.ndarray, at: np.ndarray, strict: bool) -> np.ndarray:
    """For each of the places ``at``: the nearest place to the left with a smaller value (``strict``) or one not larger.

    Place 0 must hold a value below all others.
    """
    jump = np.maximum(np.arange(len(value)) - 1, 0)
    live = at
    while len(live):
        seen = value[jump[live]]
        live = live[seen >= value[live] if strict else seen > value[live]]
        jump[live] = jump[jump[live]]  # all between are no smaller than what was jumped to
    return jump[at]


def last_squares(words: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
    """``(end, period)`` of all places where a stretch repeated ``times`` times ends and its period breaks."""
    n = len(words)
    order, place, shared = suffix_array(words)
    # borders between neighbours: only those that share words lie inside an interval
    border = np.append(shared, 0)
    border[0] = -1
    inner = np.flatnonzero(border > 0)
    left = _nearest_below(border, inner, strict=True)
    back = np.append(-1, border[::-1])
    right = len(back) - 1 - _nearest_below(back, len(back) - 1 - inner, strict=True)
    large = right - left >= times  # a stretch repeated that often starts at least as many suffixes
    inner, left, right = inner[large], left[large], right[large]
    if not len(inner):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # children of an interval: from one border of its depth to the next
    by_interval = np.lexsort((inner, right, left))
    inner, left, right = inner[by_interval], left[by_interval], right[by_interval]
    head = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]) | (border[inner[1:]] != border[inner[:-1]]))
    tail = np.append(head[1:], True)
    start = np.concatenate([np.where(head, left, np.append(0, inner[:-1])), inner[tail]])
    stop = np.concatenate([inner, right[tail]])
    number = np.cumsum(head) - 1
    interval = np.concatenate([number, number[tail]])
    lo, hi, depth = left[head], right[head], border[inner[head]]
    by_size = np.lexsort((stop - start, interval))
    largest = by_size[np.append(interval[by_size][1:] != interval[by_size][:-1], True)]
    small = np.ones(len(start), bool)
    small[largest] = False
    start, size, interval = start[small], (stop - start)[small], interval[small]
    member = order[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]
    lo, hi, depth = (np.repeat(v[interval], size) for v in (lo, hi, depth))

    def inside(suffix):
        known = (suffix >= 0) & (suffix < n)
        at = place[np.where(known, suffix, 0)]
        return known & (at >= lo) & (at < hi)

    ends, periods = [], []
    for last in (member, member + depth):  # the member is the last repetition, or the one before it
        hit = np.ones(len(member), bool)
        for back_by in range(times):
            hit &= inside(last - back_by * depth)
        end = last + depth
        going_on = hit & (end < n)
        hit[going_on] = words[end[going_on]] != words[(end - depth)[going_on]]
        ends.append(end[hit])
        periods.append(depth[hit])
    found = np.unique(np.stack([np.concatenate(ends), np.concatenate(periods)]), axis=1)
    return found[0], found[1]


def find_runs(words: np.ndarray, times: int) -> list[tuple[int, int, int]]:
    """All maximal ``(start, length, period)`` whose smallest period fits in at least ``times`` times, by start."""
    runs, known_end, known = [], -1, []
    for end, period in zip(*(v.tolist() for v in last_squares(words, times))):
        if end != known_end:
            known_end, known = end, []
        # a multiple of a shorter period with the same end is the same run
        if any(period % p == 0 and length >= 2 * period for p, length in known):
            continue
        start, step = end - times * period, 64
        while start:
            lo = max(start - step, 0)
            differ = np.flatnonzero(words[lo:start] != words[lo + period:start + period])
            start = lo + int(differ[-1]) + 1 if len(differ) else lo
            if len(differ):
                break
            step *= 2
        known.append((period, end - start))
        runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _runs_of(times: int, shortest: int):
    def run(batches):
        for batch in batches:
            found, texts = [], []
            for _, offsets, data in text_slices(batch.column("text")):
                text, starts, ends, bounds = spaced_words(data, offsets, NOT_SPACE)
                n = np.diff(bounds)
                # a number per text and word, and one of its own behind each text, so that nothing crosses texts
                doc, hashes = np.repeat(np.arange(len(n)), n), span_hashes(text, starts, ends)
                order = np.lexsort((hashes, doc))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(doc[order]) != 0)
                words, behind = np.empty(len(doc) + len(n), np.int64), bounds[1:] + np.arange(len(n))
                words[order + doc[order]] = np.cumsum(new) - 1 + len(n)
                words[behind] = np.arange(len(n))
                own: list[list[dict]] = [[] for _ in n]
                dropped = np.zeros(len(starts) + 1, np.int64)
                for start, length, period in find_runs(words, times) if len(doc) else []:
                    if length >= shortest:
                        d = int(np.searchsorted(behind, start))
                        own[d].append({"start": start - d - int(bounds[d]), "length": length, "period": period})
                        dropped[start - d + period] += 1
                        dropped[start - d + length] -= 1
                kept = np.repeat(np.cumsum(dropped)[:-1] == 0, ends - starts + 1)
                stops = np.append(0, np.cumsum(kept))[np.append(starts, len(text))[bounds]].tolist()
                raw = text[kept].tobytes()
                texts += [raw[a:max(b - 1, a)] for a, b in zip(stops, stops[1:])]
                found += own
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, times: int = 4, shortest: int = 6) -> DataFrame:
    """Stretches of words that repeat back to back, and the text without the repetitions.

    Returns one row per input row: ``doc_id``, ``runs`` (``start, length,
    period`` in words, by start and period) and ``collapsed``.  A run has the
    smallest period ``period``, is at least ``times`` periods and ``shortest``
    words long, and no neighbouring word continues it.  ``collapsed`` holds the
    words, joined by single spaces, that are not in a run behind its first
    period.  NULL, empty and blank texts have no runs and collapse to ''.
    Repeated rows and NULL ids stay as they are; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _runs_of(times, shortest),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest run, and digests of all runs and of the collapsed text.

    The longest run is the first of those with most words (NULL without runs);
    ``exponent_milli`` says how often its period fits in, in thousandths.
    ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("minus"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.minus")).alias("period"),
        F.expr("1000 * longest.length div -longest.minus").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
