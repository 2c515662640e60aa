"""Ranked search, periodic runs and fingerprints against plain Python versions.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from costlens.llm import fingerprints, periodic, ranked_search

SPACED = r"[^\x20\x09-\x0D]+"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SCHEMA = "doc_id bigint, text string, query string, score string, runs int, print string, component int, n int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "q", "s", 1, "p", 2, 3) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = [a + b for a in ("ba", "Ko", "ti", "mu", "ze") for b in ("ran", "sel", "dor", "nik", "é", "1x")]
    new = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = new(300)
    texts = [None, "", " \n\t ", "one", "two words", "ba " * 9, "a b " * 40 + "c", "x y " * 7, base, base, base + " end",
             "a " * 6 + "b b b b b b b " + "a b " * 4, new(5000), ("w " + new(7) + " ") * 500, "é" * 500]
    for _ in range(30):
        copy = base.split()
        copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append("  ".join(copy))
    texts += [new(rng.randrange(1, 90)) for _ in range(60)]
    rows = list(enumerate(texts))
    rows += rows[8:12]  # repeated rows
    return rows + [(None, base), (None, "zeran")]


def expected_ranking(docs, items, k):
    tf = [(i, Counter(re.findall(TERM, lower(t)))) for i, t in docs if i is not None]
    n_docs, total = sum(bool(c) for _, c in tf), sum(c.total() for _, c in tf)
    df = Counter(t for _, c in tf for t in c)
    out = []
    for item, text in items:
        terms = re.findall(TERM, lower(text))
        scores = []
        for i, c in tf:
            m = 25 + 75 * c.total() * n_docs // total if total else 25
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms), i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s]
    return out


@pytest.mark.parametrize("limits", [{}, {"PASS_CHARS": 200, "LISTED_DOCUMENTS": 7, "FIRST_READ": 2}])
def test_search_equals_scoring_every_document(spark, rows, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    items = [("a", "Baran kosel, tidor baran!"), ("b", rows[8][1]), ("c", None), ("d", "..."), ("e", "unknown"),
             ("f", "é 1x two"), ("g", "ba"), ("g2", "mu1x ZEÉ zeé koran")]
    found = ranked_search.search(table(spark, rows), spark.createDataFrame(
        [(i, t, 1, 1) for i, t in [*items, items[0], (None, "ba")]], "item_id string, text string, rank int, doc_id int"))
    assert sorted(tuple(r) for r in found.collect()) == expected_ranking(rows, items, 10)


def test_search_without_rows(spark, rows):
    items = spark.createDataFrame([("a", "ba")], "item_id string, text string")
    assert ranked_search.search(table(spark, []), items).count() == 0
    assert ranked_search.search(table(spark, rows), items.limit(0)).count() == 0


def test_reading_stops_when_the_rest_cannot_matter():
    """A list with a small gain is not read to its end once the best documents have all their entries."""
    class Watched:
        def __init__(self, values):
            self.values, self.furthest = values, 0

        def __len__(self):
            return len(self.values)

        def __getitem__(self, at):
            self.furthest = max(self.furthest, at.stop if isinstance(at, slice) else at)
            return self.values[at]

    common = Watched(np.sort(np.random.default_rng(1).integers(1, 50, 100_000))[::-1])
    docs, scores = ranked_search.best_documents(
        [(np.arange(20), np.full(20, 10_000)), (np.arange(100_000), common)], 100_000, 10)
    assert set(range(10)) <= set(docs.tolist()) and min(scores) >= 10_000 and common.furthest < 5_000


def plain_runs(words, times=4, shortest=6):
    out = []
    for p in range(1, len(words) // times + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                length = i + p - start
                stretch = words[start:start + length]
                if length >= max(shortest, times * p) and not any(
                        stretch[q:] == stretch[:-q] for q in range(1, p)):
                    out.append((start, length, p))
                start = i + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_trying_every_period(spark, rows):
    short = [r for r in rows if len(r[1] or "") < 20_000]
    got = Counter(tuple(r) for r in periodic.run_summary(table(spark, short)).collect())
    want = Counter()
    for i, text in short:
        words = re.findall(SPACED, text or "")
        runs = plain_runs(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        top = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        want[(i, len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2],
              sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
              sha(" ".join(w for k, w in enumerate(words) if k not in gone)))] += 1
    assert got == want and any(k[1] > 1 for k in want)


def test_runs_of_small_alphabets():
    rng = random.Random(3)
    for _ in range(500):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(1, 50))]
        assert periodic.find_runs(np.array(words), 2) == plain_runs(words, 2, 0), words


def test_runs_of_a_very_long_text(spark):
    text = "x y " * 500_000
    row = periodic.periodic_runs(table(spark, [(1, text)])).first()
    assert [tuple(r) for r in row.runs] == [(0, 1_000_000, 2)] and row.collapsed == "x y"


def plain_print(text):
    words = re.findall(SPACED, lower(text))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def components_of(prints, distance=3):
    """Smallest id reachable, by trying all pairs."""
    label = {p: p for p in prints}
    while True:
        new = {p: min(label[q] for q in prints if (p ^ q).bit_count() <= distance) for p in prints}
        if new == label:
            return label
        label = new


def test_near_copies_equal_all_pairs(spark, rows, monkeypatch):
    want = {i: plain_print(t) for i, t in rows if i is not None}
    group = components_of(set(want.values()))
    least = {}
    for i, p in want.items():
        least[group[p]] = min(i, least.get(group[p], i))
    for limit in (fingerprints.GROUP, 2):  # the second divides every group
        monkeypatch.setattr(fingerprints, "GROUP", limit)
        got = fingerprints.near_copies(table(spark, rows)).collect()
        assert len(got) == len(rows)
        for r in got:
            if r.doc_id is not None:
                assert (r.fingerprint, r.component_id) == (f"{want[r.doc_id]:016x}", least[group[want[r.doc_id]]])
    assert len({r.component_id for r in got}) < len(set(want.values()))
    assert fingerprints.near_copies(table(spark, [])).count() == 0


def test_linked_fingerprints_always_meet():
    """Fingerprints within three bits share a pair of blocks, and the pivots never discard them."""
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 200, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (200, 3)).astype(np.uint64), axis=1)
    both = np.concatenate([prints, prints ^ flips])
    x, y = fingerprints.near_pairs(both, np.tile(np.arange(200), 2))
    assert {tuple(sorted(p)) for p in zip(x.tolist(), y.tolist())} == {(i, i + 200) for i in range(200)}
    ends = fingerprints.BLOCKS
    for f in flips.tolist():
        assert sum(not f >> a & (1 << (b - a)) - 1 for a, b in zip(ends, ends[1:])) >= 2
