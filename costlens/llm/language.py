"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions and labels every
byte; the probabilities of all bytes are averaged into those of the document.
Each direction has its own gated recurrent units:

    z = sigmoid(Wz[byte] + Uz h)      share of the old state that stays
    r = sigmoid(Wr[byte] + Ur h)      share of the old state that is read
    c = tanh(Wc[byte] + Uc (r h))     new content
    h = z h + (1 - z) c

Training is backpropagation through time in numpy on pieces of labelled
texts.  For prediction a text of any length is cut into stretches that are
read side by side; each starts a few bytes early to warm up its state.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.arrays import text_slices

UNITS = 8
#: Labelled documents that training reads, in equal parts from all languages, but this many of each if it has them.
FIT_DOCUMENTS, FIT_EACH = 3000, 50
#: Characters that training reads of each document at most (from a place chosen by hash), and length of a training
#: piece in bytes.
FIT_CHARS, PIECE = 1024, 48
STEPS, BATCH, RATE = 500, 256, 0.02
#: Bytes of a text that one column of the prediction reads, after its warm-up.
STRETCH, WARM_UP = 192, 16
#: Language of texts without letters.
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _start(rng: np.random.Generator, classes: int) -> dict[str, np.ndarray]:
    weights = {"out": rng.normal(0, 0.3, (classes, 2 * UNITS)), "bias": np.zeros((classes, 1))}
    for way in "fb":
        weights[f"in_{way}"] = rng.normal(0, 0.4, (256, 3 * UNITS))
        weights[f"gates_{way}"] = rng.normal(0, 0.3, (2 * UNITS, UNITS))
        weights[f"new_{way}"] = rng.normal(0, 0.3, (UNITS, UNITS))
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _read(weights: dict[str, np.ndarray], way: str, text: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (time, units, pieces) after each byte; ``text`` is (time, pieces)."""
    gates, new = weights[f"gates_{way}"], weights[f"new_{way}"]
    h = np.zeros((UNITS, text.shape[1]), np.float32)
    states = np.empty((len(text), *h.shape), np.float32)
    table = np.ascontiguousarray(weights[f"in_{way}"])
    for t in range(len(text)):
        x = table[text[t]].T
        zr = _sigmoid(x[:2 * UNITS] + gates @ h)
        z, r = zr[:UNITS], zr[UNITS:]
        c = np.tanh(x[2 * UNITS:] + new @ (r * h))
        if keep is not None:
            keep.append((h, z, r, c))
        h = c + z * (h - c)
        states[t] = h
    return states


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-2, keepdims=True))
    return e / e.sum(-2, keepdims=True)


def _gradient(weights: dict[str, np.ndarray], text: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean cross-entropy of all bytes of the pieces."""
    kept: dict[str, list] = {"f": [], "b": []}
    forth = _read(weights, "f", text, kept["f"])
    back = _read(weights, "b", text[::-1], kept["b"])[::-1]
    both = np.concatenate([forth, back], 1)
    error = _softmax(weights["out"] @ both + weights["bias"])
    error[:, label, np.arange(len(label))] -= 1
    error /= text.size
    out = {"out": np.einsum("tcn,tun->cu", error, both, optimize=True), "bias": error.sum((0, 2))[:, None]}
    into = weights["out"].T @ error
    for way, read, d in (("f", text, into[:, :UNITS]), ("b", text[::-1], into[::-1, UNITS:])):
        gates, new = weights[f"gates_{way}"], weights[f"new_{way}"]
        d_in, d_gates, d_new = np.zeros_like(weights[f"in_{way}"]), np.zeros_like(gates), np.zeros_like(new)
        carry = np.zeros((UNITS, text.shape[1]), np.float32)
        for t in range(len(read) - 1, -1, -1):
            h, z, r, c = kept[way][t]
            dh = d[t] + carry
            dc = dh * (1 - z) * (1 - c * c)
            through = new.T @ dc
            dzr = np.concatenate([dh * (h - c) * z * (1 - z), through * h * r * (1 - r)])
            d_new += dc @ (r * h).T
            d_gates += dzr @ h.T
            np.add.at(d_in, read[t], np.concatenate([dzr, dc]).T)
            carry = dh * z + through * r + gates.T @ dzr
        out |= {f"in_{way}": d_in, f"gates_{way}": d_gates, f"new_{way}": d_new}
    return out


def train(texts: list[bytes], labels: np.ndarray, classes: int, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights learned from texts and their class numbers; languages count alike, however rare."""
    rng = np.random.default_rng(seed)
    weights = _start(rng, classes)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    padded = [np.frombuffer(t.ljust(PIECE), np.uint8) for t in texts]
    members = [np.flatnonzero(labels == c) for c in range(classes)]
    for step in range(1, STEPS + 1):
        label = rng.integers(0, classes, BATCH)
        rows = [members[c][rng.integers(len(members[c]))] for c in label]
        starts = [rng.integers(len(padded[i]) - PIECE + 1) for i in rows]
        text = np.stack([padded[i][s:s + PIECE] for i, s in zip(rows, starts)], 1)
        rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for k, g in _gradient(weights, text, label).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return weights


def document_probabilities(weights: dict[str, np.ndarray], offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """(texts, classes): mean over all bytes of each text; zeros for empty texts."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), pieces)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH + offsets[text]
    out = np.zeros((len(sizes), len(weights["bias"])))
    left = np.minimum(STRETCH, offsets[text + 1] - first)
    order = np.argsort(-left, kind="stable")  # stretches of like length are read together
    for lo in range(0, len(order), 2048):
        rows = order[lo:lo + 2048]
        steps = np.arange(-WARM_UP, int(left[rows[0]]) + WARM_UP)[:, None]
        at = first[rows] + steps
        # outside the text a line feed stands in
        inside = (at >= offsets[text[rows]]) & (at < offsets[text[rows] + 1])
        read = np.where(inside, data[np.clip(at, 0, len(data) - 1)], 10)
        forth = _read(weights, "f", read[:-WARM_UP])[WARM_UP:]
        back = _read(weights, "b", read[:WARM_UP - 1:-1])[::-1][:len(forth)]
        logits = (weights["out"][:, :UNITS] @ forth + weights["out"][:, UNITS:] @ back) + weights["bias"]
        own = (steps[WARM_UP:-WARM_UP] < left[rows])[:, None]
        np.add.at(out, text[rows], (_softmax(logits) * own).sum(0).T)
    return out / np.maximum(sizes, 1)[:, None]


def identify_language(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Language of every document; one row per input row: ``doc_id, held_out, lang_pred, score``.

    ``docs`` has ``doc_id, text, lang``.  The network is trained on documents
    with a language, none of them held out (crc32 of the id modulo ``folds``).
    Of every language about as many are chosen by hash, however rare it is:
    its part of ``FIT_DOCUMENTS``, ``FIT_EACH`` or all it has.  NULL texts and texts
    without any letter are ``und`` with score 0, as is everything when no
    document has a language.  The score is the pooled probability.  Other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text", "lang")
    is_held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))
    labelled = docs.filter(~is_held_out).filter("lang IS NOT NULL AND length(text) > 0")
    parts = 1 << 40
    sizes = labelled.groupBy("lang").count().collect()
    each = max(FIT_DOCUMENTS // max(len(sizes), 1), FIT_EACH)
    shares = docs.sparkSession.createDataFrame(
        [(r["lang"], int(parts * min(1.0, each / r["count"]))) for r in sizes], "_lang string, _share bigint")
    place = 1 + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - FIT_CHARS, F.lit(0)) + 1)
    sample = (labelled.join(F.broadcast(shares), F.col("lang") == F.col("_lang"))
              .filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)) < F.col("_share"))
              .select("doc_id", F.encode(F.substr("text", place.cast("int"), F.lit(FIT_CHARS)), "UTF-8").alias("text"),
                      "lang").toPandas()
              .sort_values(["doc_id", "lang"]))
    names = sorted(set(sample["lang"]))
    weights = (train([bytes(t) for t in sample["text"]], np.searchsorted(names, list(sample["lang"])), len(names))
               if names else None)

    def run(batches):
        for batch in batches:
            best, score = [], []
            for _, offsets, data in text_slices(batch.column("text")):
                if names:
                    p = document_probabilities(weights, offsets, data)
                    best += [names[i] for i in p.argmax(1)]
                    score += p.max(1).tolist()
                else:
                    best += [UNKNOWN] * (len(offsets) - 1)
                    score += [0.0] * (len(offsets) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lettered"), pa.array(best, pa.string()),
                 pa.array(score, pa.float64())], ["doc_id", "lettered", "best", "p"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", "text", lettered.alias("lettered"))
    schema = docs.select("doc_id", lettered.alias("lettered"), F.lit("").alias("best"), F.lit(0.0).alias("p")).schema
    for field in schema:
        field.nullable = True
    return rows.mapInArrow(run, schema).select(
        "doc_id", is_held_out.alias("held_out"),
        F.when(F.col("lettered"), F.col("best")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.least(F.col("p"), F.lit(1.0))).otherwise(0.0).alias("score"))
