"""The corpus operators against plain Python versions, on small tables built here.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from costlens.llm import (boilerplate, decontaminate, language, licenses, mixing, ngram_join, quality, repeats,
                          suffixes, tokens, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, source string, _id string, _lang string, _doc int, digest int"
LABELS = "doc_id bigint, quality int, toxic int"
SPACED = r"[^\x20\x09-\x0D]+"


def table(spark, texts, langs=None, sources=None):
    """Documents 0, 1, ... with columns whose names the operators use themselves."""
    rows = [(i, t, (langs or ["en"])[i % len(langs or "x")], (sources or ["a", "b", None])[i % len(sources or "xyz")],
             "x", "y", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Passages, near copies, copies, odd and long texts."""
    rng = random.Random(5)
    words = [a + b for a in ("ba", "ko", "ti", "mu", "ze") for b in ("ran", "sel", "dor", "nik", "é", "1x")]
    new = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = new(30), new(120)
    out = [None, "", "  \n\t ", "one", "two words", base, base, base + " end", shared, new(40) + "\n" + shared,
           shared + ". " + new(50), "é" * 130, "é" * 131, new(4000), "a" * 300, "a" * 90]
    for _ in range(25):
        copy = base.split()
        for _ in range(rng.randrange(1, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        out.append(" ".join(copy))
    return out + [new(rng.randrange(1, 90)) for _ in range(15)]


def rows_by_id(df):
    out = {r["doc_id"]: r for r in df.collect()}
    assert len(out) == df.count()
    return out


def test_repeats_equal_a_scan_of_all_strings(spark, texts):
    got, seen = rows_by_id(repeats.remove_repeats(table(spark, texts))), set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        strings = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        assert tuple(got[i])[1:] == (len(raw), len(gone), sum(k - 1 not in gone for k in gone),
                                     hashlib.sha256(kept).hexdigest()), i


@pytest.mark.parametrize("letters,n,length", [(2, 600, 50), (26, 900, 50), (1, 200, 50), (3, 300, 10), (5, 1, 50)])
def test_suffixes_are_sorted(letters, n, length):
    text = np.random.default_rng(n).integers(65, 65 + letters, n + length, dtype=np.uint8)
    order, equal = suffixes.sort_suffixes(text, np.arange(n), length)
    found = [text.tobytes()[i:i + length] for i in order]
    assert found == sorted(found) and sorted(order) == list(range(n))
    assert all((a == b) == (x == y) for a, b, x, y in zip(found, found[1:], equal, equal[1:]))


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_ngram_join_equals_all_pairs(spark, texts, n, percent):
    def grams(text):
        words = re.findall(SPACED, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets, name = [grams(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if x == old else x for x in name]
    got = rows_by_id(ngram_join.similar_documents(table(spark, texts), n, percent))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == [
        (len(s), name[i]) for i, s in enumerate(sets)]


def test_comparison_in_blocks_finds_the_same_links(spark, texts, monkeypatch):
    whole = rows_by_id(ngram_join.similar_documents(table(spark, texts)))
    for name in ("BLOCK_DOCUMENTS", "SKETCH_DOCUMENTS"):
        monkeypatch.setattr(ngram_join, name, 4)
    monkeypatch.setattr(ngram_join, "SKETCH_WORDS", 20)
    assert rows_by_id(ngram_join.similar_documents(table(spark, texts))) == whole


def test_sets_meet_once_per_size_class(spark):
    def meetings(sizes):
        rows = spark.createDataFrame([(i, 7, n) for i, n in enumerate(sizes)], "digest bigint, family bigint, n bigint")
        parts = {}
        for r in ngram_join._in_blocks(rows, 80, 1000, 1_000_000).collect():
            parts.setdefault(r.family, []).append(sizes[r.digest])
        return sorted(map(sorted, parts.values()))

    assert meetings([100, 101, 102]) == [[100, 101, 102]]
    assert meetings([100, 101, 120, 150]) == [[100, 101, 120], [120, 150]]
    assert meetings([100, 300]) == []


def test_sets_chained_by_common_passages_stay_in_small_families(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SKETCH_DOCUMENTS", 10)
    groups = [(i, i + 1) for i in range(30)] + [(100, 101, 102), (101, 102)]
    rows = [(1000 + g, min(members), m, len(members)) for g, members in enumerate(groups) for m in members]
    got = ngram_join._families(spark.createDataFrame(rows, "shared bigint, first bigint, digest bigint, sets bigint")).collect()
    families = [{r.digest for r in got if r.family == f} for f in {r.family for r in got}]
    assert all(any(set(g) <= f for f in families) for g in groups)
    assert sorted(map(len, families)) == [2] * 30 + [3]


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(4)
    for size in (1, 20, 33, 400, 5000):
        pool = np.sort(rng.integers(0, 2**63, 2 * size, dtype=np.uint64))
        a, b = pool[rng.random(len(pool)) < 0.6], pool[rng.random(len(pool)) < 0.6]
        data = ngram_join.sketches(np.array([0, len(a), len(a) + len(b)]), np.concatenate([a, b]))
        short = min(map(len, data))
        x, y = (np.bitwise_xor.reduce(np.frombuffer(d, np.uint8).reshape(-1, short), axis=0) for d in data)
        assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_one_document_of_each_group_of_near_copies_stays(spark):
    words = [f"w{i}" for i in range(100)]
    text, near, other = " ".join(words), " ".join(words[:95]), " ".join(words[::-1])
    rows = [(1, other), (1, other), (2, text), (3, near), (3, near), (None, near), (None, "alone"), (None, "alone"),
            (4, "alone"), (5, None), (6, ""), (7, "new")]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id bigint, text string, key string, row int")
    kept = ngram_join.without_near_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 5, 6, 7]


def test_benchmark_passages_equal_a_scan(spark, texts):
    items = [(3, texts[8]), (20, "KORAN,tisel"), (100, texts[8] + " more"), (7, None), (8, "..."), (None, texts[5])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = texts + ["so koran TISEL it is", "koran"]
    got = rows_by_id(decontaminate.find_contamination(
        table(spark, docs), spark.createDataFrame(items, "item_id bigint, text string")))
    for i, text in enumerate(docs):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage) if item is not None else []
            size = min(10, len(p))
            windows = {tuple(p[k:k + size]) for k in range(len(p) - size + 1)} if p else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        assert tuple(got[i])[1:6] == (len(own), len(hit), len(found), hashlib.sha256(
            ",".join(sorted(found)).encode()).hexdigest(), bool(hit)), i


def test_several_benchmark_passes_agree_with_one(spark, texts, monkeypatch):
    items = spark.createDataFrame([(i, t) for i, t in enumerate(texts[8:30])], "item_id bigint, text string")
    one = rows_by_id(decontaminate.find_contamination(table(spark, texts), items))
    monkeypatch.setattr(decontaminate, "PASS_CHARS", 6000)
    assert rows_by_id(decontaminate.find_contamination(table(spark, texts), items)) == one


def test_word_measures_equal_plain_python(spark, texts):
    docs = texts + ["a b c a b c\nx # $\n\nx # $\n a b", "one\none\none "]
    got = rows_by_id(quality.quality_rules(table(spark, docs), spark.createDataFrame([], LABELS)))
    for i, text in enumerate(docs):
        words = re.findall(SPACED, text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(SPACED, x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(got[i])[1:8] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                      len(lines) - len(set(lines)), len(repeated), failed, not failed), i


def test_quality_cutoffs_reject_bad_and_keep_good_documents(spark):
    good = ["plain words that say something new %d %d" % (i, i * 7) + " and more of it" * 0 + " ".join(
        f" w{i}x{j}" for j in range(60)) for i in range(1200)]
    bad = [" ".join(f"w{i}x{j}###" for j in range(60)) for i in range(60)]
    docs = table(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 1200), 0) for i in range(1260)], LABELS)
    got = rows_by_id(quality.quality_rules(docs, labels, max_rejection=0.05))
    assert all(got[i]["kept"] for i in range(1200))
    assert not any(got[i]["kept"] for i in range(1200, 1260))
    # ten good documents cannot show anything, so nothing but the base rule rejects
    few = rows_by_id(quality.quality_rules(docs, labels.filter("doc_id < 10"), max_rejection=0.05))
    assert all(r["kept"] for r in few.values())


def test_quality_rules_hold_in_languages_with_few_labels(spark):
    good = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(1000)]
    bad = [" ".join(f"w{i}x{j}#" for j in range(60)) for i in range(40)]
    # 600, 390 and 10 good documents of three languages, and bad ones of these and of one without labels
    langs = ["a"] * 600 + ["b"] * 390 + ["c"] * 10 + ["a", "b", "c", "d"] * 10
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1000)], LABELS)
    got = rows_by_id(quality.quality_rules(table(spark, good + bad, langs), labels))
    assert all(got[i]["kept"] for i in range(1000))
    assert all(got[i]["failed_rules"] == ["symbol_share"] for i in range(1000, 1040))


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    sources = ["a", "b", "c", "d", None]
    texts = ["w " * rng.randrange(0, 60) for _ in range(1500)]
    got = rows_by_id(mixing.mix_sources(table(spark, texts, sources=sources)))
    size = {s: sum(len(t.split()) for i, t in enumerate(texts) if sources[i % 5] == s) for s in sources}
    weight, capped, total = dict(zip(sources, (5, 2, 1, 5, 2))), {}, 1.5 * sum(size.values())
    while True:
        left = total - sum(capped.values())
        free = {s: left * weight[s] / sum(w for x, w in weight.items() if x not in capped)
                for s in sources if s not in capped}
        over = {s: 2.0 * size[s] for s, t in free.items() if t > 2 * size[s]}
        if not over:
            break
        capped |= over
    target = capped | free
    for k, s in enumerate(sources):
        own = [got[i] for i in range(k, len(texts), 5)]
        assert all(r["source_size"] == size[s] and abs(r["target"] - target[s]) < 1e-6 for r in own)
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)
        assert abs(sum(r["taken"] for r in own) - target[s]) <= 60
    docs = table(spark, texts, sources=sources)
    taken = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).select("doc_id").collect())
    assert taken == Counter({i: r["copies"] for i, r in got.items() if r["copies"]})
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_packed_ids_come_back():
    rng = np.random.default_rng(2)
    for top in (2, 60, 50257, 2**32, 2**63):
        for n in (0, 1, 255, 256, 257, 3000):
            ids = rng.integers(0, top, n, dtype=np.uint64)
            ids[rng.random(n) < 0.5] %= np.uint64(3)
            words, offsets = tokens.pack(ids)
            assert (tokens.unpack(words, offsets, n) == ids).all()


def test_ids_that_look_like_escapes_come_back():
    rng = np.random.default_rng(3)
    wide = np.array([2**64 - 1, 15 << 60, 2**60, 7], np.uint64)
    for n in (1, 2, 5, 256, 257, 1000):
        ids = wide[rng.integers(0, 4, n)]
        assert (tokens.unpack(*tokens.pack(ids), n) == ids).all()


def test_token_files_hold_what_the_library_encodes(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, docs = Tokenizer.from_file(path), texts + [
        "a  b   c\n d \n\n e\t f <|endoftext|> x's 'll  z \x85 q　w  ", "it's 3.5% O’Neil,\nnew line.\r\nold", " x"]
    got, start = rows_by_id(tokens.encode_tokens(table(spark, docs), path)), 0
    for i, text in enumerate(docs):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_language_of_held_out_documents(spark):
    rng = random.Random(1)
    parts = {"x1": ["ska", "fjor", "lund", "berg"], "x2": ["cio", "zza", "etto", "ari"]}
    made = [(lang := ("x1", "x2")[i % 2], " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30)))
            for i in range(300)]
    texts = [t for _, t in made] + [None, "", "12 34"]
    got = rows_by_id(language.identify_language(table(spark, texts, ["x1", "x2"])))
    held_out = [i for i in range(300) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert [i for i in range(300) if got[i]["held_out"]] == held_out
    assert np.mean([got[i]["lang_pred"] == made[i][0] for i in held_out]) > 0.95
    assert all(got[i]["lang_pred"] == "und" for i in (300, 301, 302))


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "FIT_DOCUMENTS", 100)
    rng = random.Random(2)
    parts = {"x1": ["ska", "fjor", "lund"], "x2": ["cio", "zza", "etto"], "x3": ["qu", "wyx", "hux"]}
    langs = ["x1", "x2"] * 2000 + ["x3"] * 20
    texts = [" ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(15)) for lang in langs]
    got = rows_by_id(language.identify_language(table(spark, texts, langs)))
    assert np.mean([got[i]["lang_pred"] == "x3" for i in range(4000, 4020)]) > 0.9


def test_gradient_of_the_network_is_right():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in language._start(rng, 3).items()}
    text, label = rng.integers(97, 101, (6, 4)), np.array([0, 1, 2, 1])

    def loss():
        both = np.concatenate([language._read(weights, "f", text), language._read(weights, "b", text[::-1])[::-1]], 1)
        p = language._softmax(weights["out"] @ both + weights["bias"])
        return -np.log(p[:, label, np.arange(4)]).mean()

    gradient = language._gradient(weights, text, label)
    for name, place in (("gates_f", (1, 2)), ("new_b", (3, 3)), ("in_f", (98, 5)), ("in_b", (99, 20)), ("out", (1, 9))):
        before = weights[name][place]
        weights[name][place] = before + 1e-2
        up = loss()
        weights[name][place] = before - 1e-2
        down = loss()
        weights[name][place] = before
        assert abs((up - down) / 2e-2 - gradient[name][place]) < 1e-3, name


def test_lexicon_folds_spellings_and_respects_exceptions():
    lexicon = toxicity.Lexicon({"idiot": 2.0, "clown": 1.0}, ("class clown",))
    for text in ("an IDIOT!", "1d10t", "іdіоt", "ídiöt"):
        assert lexicon.measure(text) > 0, text
    for text in ("idiotic", "the class clown", "", None, "clowns"):
        assert lexicon.measure(text) == 0, text


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(4)
    plain = ["w%d" % i for i in range(400)]
    toxic = [i % 4 == 0 for i in range(600)]
    texts = []
    for bad in toxic:
        words = rng.choices(plain, k=40)
        if bad:
            words[rng.randrange(40)] = "grobbel"
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, 1, int(t)) for i, t in enumerate(toxic)], LABELS)
    got = rows_by_id(toxicity.score_toxicity(table(spark, texts + [None, ""]), labels))
    held_out = [i for i in range(600) if got[i]["held_out"]]
    assert held_out == [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([got[i]["predicted"] == toxic[i] for i in held_out]) > 0.95
    assert got[600]["predicted"] == got[601]["predicted"] == 0


def test_boilerplate_lines_go_and_others_stay(spark):
    texts = [f"own {i}\n Menu \n\nfew {i % 3}" for i in range(12)] + [None, "", "Menu"]
    sources = [f"s{i}" for i in range(15)]
    got = rows_by_id(boilerplate.remove_boilerplate(table(spark, texts, sources=sources), min_sites=5))
    assert all(got[i]["text"] == f"own {i}\n\nfew {i % 3}" and got[i]["n_removed"] == 1 for i in range(12))
    assert (got[12]["text"], got[13]["text"], got[14]["text"]) == (None, "", "")


def test_lines_are_compared_without_any_outer_white_space(spark):
    texts = [f"own {i}\r\n{'Menu' if i % 2 else chr(9) + 'Menu '}\r\n\r\n \r\nlast {i}\r" for i in range(12)]
    got = rows_by_id(boilerplate.remove_boilerplate(table(spark, texts, sources=[f"s{i}" for i in range(12)]), min_sites=10))
    assert all(got[i]["text"] == f"own {i}\r\n\r\n \r\nlast {i}\r" for i in range(12))


def test_sites_near_the_threshold_are_counted_exactly(spark):
    texts = [f"{'nine' if i < 9 else 'x'}\n{'ten' if i < 10 else 'y'}\nown {i}" for i in range(12)]
    got = boilerplate.boilerplate_lines(table(spark, texts * 2, sources=[f"s{i}" for i in range(12)]), 10)
    assert [r.n_sites for r in got.collect()] == [10]


def test_terms_within_phrases_are_excused_also_in_long_texts():
    rng = random.Random(2)
    terms, phrases = {"bad": 1.0, "bad dog": 2.0, "dog": 1.0}, ("good bad", "bad cat bad", "no dog bad")
    lexicon = toxicity.Lexicon(terms, phrases)
    for _ in range(50):
        text = " ".join(rng.choice(["bad", "dog", "cat", "good", "no"]) for _ in range(30))
        where = lambda p: {(m.start(), m.start() + len(p)) for m in re.finditer(rf"\b(?={p}\b)", text)}
        excused = {s for p in phrases for s in where(p)}
        want = {(a, b) for t in terms for a, b in where(t) if not any(x <= a and b <= y for x, y in excused)}
        assert {m[:2] for m in lexicon.matches(text)} == want
    began = time.monotonic()
    assert not toxicity.Lexicon({"stupid": 1.0}, ("stupid question",)).matches("stupid question " * 70_000)
    assert time.monotonic() - began < 5


def test_long_texts_and_full_licenses_are_searched(spark):
    texts = ["permission\n" + "\n" * 100_000 + "end", "MIT License " * 20_000, "x\n \n" * 50_000 + "\nLicensed under the MIT License.",
             *[licenses._full_text(n) for n in ("LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0")]]
    got = {tuple(r) for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert {(3, "LGPL-2.1", "text", 1), (4, "LGPL-3.0", "text", 1), (5, "MPL-2.0", "text", 1),
            (6, "CC0-1.0", "text", 1)} <= got
    assert {r[1] for r in got if r[0] == 2} == {"MIT"}


def test_licenses_match_entire_units_in_any_spelling(spark):
    mit = dict((k, v) for k, v in reversed(licenses.LICENSES) if len(v) > 500)["MIT"]
    texts = ["Copyright (c) 2020 Somebody\n\n" + mit.replace("sublicense", "sub-licence").upper(),
             "Intro.\n\n" + mit + "\n\nOutro.", mit.replace("free of charge", "for money"),
             "word\nlicensed under the apache licence version 2.0", None, ""]
    got = {(r["doc_id"], r["license"], r["scope"]) for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert got == {(0, "MIT", "text"), (1, "MIT", "paragraph"), (3, "Apache-2.0", "line")}


def test_licenses_are_found_with_titles_and_blank_lines(spark):
    mit = dict((k, v) for k, v in reversed(licenses.LICENSES) if "hereby granted, free" in v)["MIT"]
    mit = mit.replace("conditions:\n", "conditions:\n\n").replace("THE SOFTWARE IS", "\nTHE SOFTWARE IS")
    apache, _, header = [v for k, v in licenses.LICENSES if k == "Apache-2.0"][:3]
    comment = "/*\n" + "\n".join(" * " + line for line in header.split("\n")) + "\n */\n\nint x;"
    texts = ["MIT License\n\nCopyright (c) 2020 Somebody\n\n" + mit, "Intro.\n\n" + mit + "\n\nOutro.\n\n" + mit,
             apache, "Intro.\n\n" + apache, comment, "Intro.\n\n" + mit.replace("free of charge", "for money")]
    got = {tuple(r) for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert got == {(0, "MIT", "text", 1), (1, "MIT", "paragraph", 2), (2, "Apache-2.0", "text", 1),
                   (3, "Apache-2.0", "paragraph", 1), (4, "Apache-2.0", "paragraph", 1)}


def test_empty_tables_give_no_rows(spark):
    docs, labels = table(spark, ["x"]).filter("false"), spark.createDataFrame([], LABELS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (repeats.remove_repeats(docs), boilerplate.remove_boilerplate(docs),
                   language.identify_language(docs), mixing.mix_sources(docs), quality.quality_rules(docs, labels),
                   ngram_join.similar_documents(docs), licenses.find_licenses(docs),
                   tokens.encode_tokens(docs, path), toxicity.score_toxicity(docs, labels),
                   decontaminate.find_contamination(docs, spark.createDataFrame([], "item_id bigint, text string"))):
        assert result.count() == 0


def test_cleaning_sends_each_text_once(spark, monkeypatch):
    sent, searcher = [], decontaminate._searcher
    monkeypatch.setattr(decontaminate, "_searcher",
                        lambda names, texts, columns: sent.append(columns) or searcher(names, texts, columns))
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"so {passage} so", "a"), (2, "other words", "b"), (3, None, None)],
                                 "doc_id bigint, text string, source string")
    items = spark.createDataFrame([("i", passage)], "item_id string, text string")
    clean = decontaminate.clean_documents(docs, items)
    assert sorted(map(tuple, clean.collect())) == [(2, "other words", "b"), (3, None, None)]
    assert clean.columns == docs.columns
    assert sent == [["doc_id", "text", "source", "_n_words", "_hits", "_items"]]
