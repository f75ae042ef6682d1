"""Toxicity of texts by a bidirectional recurrent network over words and their characters.

The network reads overlapping windows of words. A text is as toxic as its worst window.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 16
STRIDE = 8
WORD_BUCKETS, CHAR_BUCKETS = 1 << 13, 1 << 12
INPUTS, HIDDEN = 16, 8
# Bounds of the labelled sample: texts per label, and the longest text to learn from.
TEXTS_PER_LABEL = 2_500
MAX_TRAINING_CHARS = 10_000
ROUNDS, STEPS_PER_ROUND, BATCH, RATE, TABLE_RATE, DECAY = 8, 60, 256, 0.01, 0.05, 0.05
WINDOWS_PER_STEP = 4096
CHARS_PER_STEP = 1 << 22

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z are lower-cased.
_BYTES = np.full(256, ord(" "), dtype=np.uint8)
_BYTES[128:] = np.arange(128, 256)
for _first, _last in ("09", "az"):
    _BYTES[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_BYTES[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every stretch, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


@dataclass
class Words:
    """The words of some texts: distinct words with their hashed features, and each text's words in order."""

    buckets: np.ndarray
    trigrams: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Words":
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        flat = _BYTES[np.frombuffer(b" " + b" ".join(encoded) + b" ", dtype=np.uint8)]
        inside = flat != ord(" ")
        edges = np.flatnonzero(np.diff(inside.view(np.int8)))
        begins, lengths = edges[::2] + 1, edges[1::2] - edges[::2]
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(flat[inside].tobytes())]
        ).dictionary_encode()
        ends = np.searchsorted(begins, np.cumsum([len(e) + 1 for e in encoded]))
        # Each distinct word stands between marks; its features are all runs of three bytes.
        distinct = words.dictionary.to_pylist()
        sizes = np.fromiter(map(len, distinct), dtype=np.int64, count=len(distinct))
        marked = np.frombuffer(b"".join(b"<%b>" % w for w in distinct) + b"  ", dtype=np.uint8).astype(np.uint64)
        runs = (marked[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (marked[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (marked[2:] * np.uint64(0x165667B19E3779F9))
        runs ^= runs >> np.uint64(29)
        runs *= np.uint64(0xBF58476D1CE4E5B9)
        runs = runs[_stretches(np.cumsum(sizes + 2) - sizes - 2, sizes)]
        firsts = np.cumsum(sizes) - sizes
        whole = np.add.reduceat(runs, firsts) if len(firsts) else runs
        return cls(
            (whole >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS, (runs >> np.uint64(40)).astype(np.int64) % CHAR_BUCKETS,
            firsts, sizes, words.indices.to_numpy().astype(np.int64), ends,
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word codes by window, -1 beyond a short text's end, and the text of each window."""
        begins = np.append(0, self.ends[:-1])
        sizes = self.ends - begins
        each = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
        owner = np.repeat(np.arange(len(sizes)), each)
        step = _stretches(np.zeros(len(each), dtype=np.int64), each) * STRIDE
        # The last window ends with the text.
        step = np.minimum(step, np.maximum(0, sizes[owner] - WINDOW))
        places = step[:, None] + np.arange(WINDOW)
        codes = np.append(self.codes, -1)
        return np.where(places < sizes[owner][:, None], codes[np.minimum(begins[owner][:, None] + places, len(self.codes))], -1), owner


def _sum_by(places: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows that belong to each of ``n`` places."""
    out, order = np.zeros((n, rows.shape[1]), rows.dtype), np.argsort(places, kind="stable")
    found, firsts = np.unique(places[order], return_index=True)
    if len(found):
        out[found] = np.add.reduceat(rows[order], firsts)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class RecurrentScorer:
    """Two gated recurrent layers, one per direction, pooled by attention to one logit per window."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.p = {"word": normal(WORD_BUCKETS, INPUTS, scale=0.02), "char": normal(CHAR_BUCKETS, INPUTS, scale=0.02), "look": normal(2 * HIDDEN, scale=0.3), "out": normal(2 * HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"W{side}": normal(INPUTS, 3 * HIDDEN, scale=0.25), f"U{side}": normal(HIDDEN, 3 * HIDDEN, scale=0.35), f"b{side}": np.zeros(3 * HIDDEN, np.float32)}

    def inputs(self, words: Words, which: np.ndarray) -> np.ndarray:
        """The input vector of each chosen distinct word: its own plus the mean of its characters'."""
        sizes = words.sizes[which]
        runs = self.p["char"][words.trigrams[_stretches(words.firsts[which], sizes)]]
        return self.p["word"][words.buckets[which]] + np.add.reduceat(runs, np.cumsum(sizes) - sizes) / sizes[:, None].astype(np.float32)

    def _read(self, gates: np.ndarray, codes: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        out = np.zeros((WINDOW, len(codes), HIDDEN), np.float32)
        h, inner = np.zeros((len(codes), HIDDEN), np.float32), self.p[f"U{side}"]
        for t in range(WINDOW) if side == "f" else reversed(range(WINDOW)):
            x, g = gates[codes[:, t]], h @ inner
            zr = _sigmoid(x[:, : 2 * HIDDEN] + g[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + r * g[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, new, g[:, 2 * HIDDEN :]))
            h = (new + z * (h - new)) * (codes[:, t] >= 0)[:, None]
            out[t] = h
        return out

    def _pool(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.where(codes.T >= 0, states @ self.p["look"], -30)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ self.p["out"] + self.p["bias"], weight, pooled

    def window_scores(self, words: Words, codes: np.ndarray) -> np.ndarray:
        """Probability that each window is toxic."""
        if not len(words.sizes):
            return np.full(len(codes), _sigmoid(self.p["bias"])[0])
        inputs = self.inputs(words, np.arange(len(words.sizes)))
        gates = [inputs @ self.p[f"W{s}"] + self.p[f"b{s}"] for s in "fb"]
        scores = [np.zeros(0)]
        for at in range(0, len(codes), WINDOWS_PER_STEP):
            part = codes[at : at + WINDOWS_PER_STEP]
            states = np.concatenate([self._read(g, part, s, None) for g, s in zip(gates, "fb")], axis=2)
            scores.append(_sigmoid(self._pool(states, part)[0]))
        return np.concatenate(scores)

    def gradients(self, words: Words, codes: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over some windows."""
        which, local = np.unique(codes, return_inverse=True)
        local = local.reshape(codes.shape) - (which[0] < 0)
        which = which[which >= 0]
        inputs = self.inputs(words, which)
        kept = {"f": [], "b": []}
        states = np.concatenate([self._read(inputs @ self.p[f"W{s}"] + self.p[f"b{s}"], local, s, kept[s]) for s in "fb"], axis=2)
        logit, weight, pooled = self._pool(states, local)
        d = ((_sigmoid(logit) - toxic) / len(codes)).astype(np.float32)
        grad = {"out": d @ pooled, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * self.p["out"]
        d_weight = np.einsum("tnh,nh->tn", states, d_pooled)
        d_look = weight * (d_weight - (weight * d_weight).sum(axis=0))
        grad["look"] = np.einsum("tn,tnh->h", d_look, states)
        d_states = weight[:, :, None] * d_pooled + d_look[:, :, None] * self.p["look"]
        places, d_inputs = [], []
        for k, side in enumerate("fb"):
            d_h, inner = 0, self.p[f"U{side}"]
            grad |= {f"U{side}": np.zeros_like(inner), f"W{side}": np.zeros_like(self.p[f"W{side}"]), f"b{side}": np.zeros(3 * HIDDEN, np.float32)}
            for t, h, z, r, new, g_new in reversed(kept[side]):
                live = local[:, t] >= 0
                d_h = (d_h + d_states[t, :, k * HIDDEN : (k + 1) * HIDDEN]) * live[:, None]
                d_new = d_h * (1 - z) * (1 - new**2)
                d_z = d_h * (h - new) * z * (1 - z)
                d_r = d_new * g_new * r * (1 - r)
                d_gate = np.concatenate([d_z, d_r, d_new], axis=1)
                d_inner = np.concatenate([d_z, d_r, d_new * r], axis=1)
                grad[f"U{side}"] += h.T @ d_inner
                grad[f"W{side}"] += inputs[local[:, t]].T @ (d_gate * live[:, None])
                grad[f"b{side}"] += d_gate.sum(axis=0)
                places.append(local[live, t])
                d_inputs.append(d_gate[live] @ self.p[f"W{side}"].T)
                d_h = d_h * z + d_inner @ inner.T
        d_inputs = _sum_by(np.concatenate(places), np.concatenate(d_inputs), len(which))
        grad["word"] = _sum_by(words.buckets[which], d_inputs, WORD_BUCKETS)
        sizes = words.sizes[which]
        each = np.repeat(d_inputs / sizes[:, None].astype(np.float32), sizes, axis=0)
        grad["char"] = _sum_by(words.trigrams[_stretches(words.firsts[which], sizes)], each, CHAR_BUCKETS)
        return grad

    def fit(self, texts: list[str], toxic: np.ndarray, seed: int = 7) -> "RecurrentScorer":
        """Learn from labelled texts, of which only the label of the whole is known.

        A toxic text teaches by its worst window: at first the one with the word
        that is most typical of toxic texts, later the one that scores highest.
        Clean texts teach by their worst window too, and by as many random ones.
        """
        random, words = np.random.default_rng(seed), Words.of(texts)
        codes, owner = words.windows()
        typical = _typical_of(words, toxic)
        worst = np.append(typical, -np.inf)[codes].max(axis=1)
        moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in self.p.items()}
        step = 0
        for turn in range(ROUNDS):
            if turn >= 2:
                worst = self.window_scores(words, codes)
            order = np.lexsort((worst, owner))
            last = order[np.append(np.flatnonzero(np.diff(owner)), len(owner) - 1)]
            clean = np.flatnonzero(toxic[owner] == 0)
            extra = random.choice(clean, min(len(clean), len(last))) if len(clean) else clean
            chosen = np.concatenate([last, extra])
            for _ in range(STEPS_PER_ROUND):
                part, step = random.choice(chosen, min(BATCH, len(chosen)), replace=False), step + 1
                if not (codes[part] >= 0).any():
                    continue
                for name, g in self.gradients(words, codes[part], toxic[owner[part]]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (g - mean)
                    # One step size for a whole table of embeddings: words met once must not learn as fast as common ones.
                    square += 0.01 * (((g * g).max() if name in ("word", "char") else g * g) - square)
                    self.p[name] -= (TABLE_RATE if name in ("word", "char") else RATE) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6) + RATE * DECAY * self.p[name]
        return self

    def score(self, texts: pd.Series) -> pd.Series:
        """The score of each text's worst window, from 0 to 1; null and wordless texts score as an empty window."""
        filled = texts.fillna("").tolist()
        sizes, out, start = np.cumsum([len(t) for t in filled]), [np.zeros(0)], 0
        while start < len(filled):
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + CHARS_PER_STEP)))
            words = Words.of(filled[start:stop])
            codes, owner = words.windows()
            out.append(np.maximum.reduceat(self.window_scores(words, codes), np.searchsorted(owner, np.arange(stop - start))))
            start = stop
        return pd.Series(np.concatenate(out).astype(float), index=texts.index)


def _typical_of(words: Words, toxic: np.ndarray) -> np.ndarray:
    """How much more often each distinct word occurs in toxic texts than in others, as smoothed log odds."""
    owner = np.repeat(np.arange(len(words.ends)), np.diff(words.ends, prepend=0))
    pairs = np.unique(owner * (len(words.sizes) + 1) + words.codes)
    texts, codes = pairs // (len(words.sizes) + 1), pairs % (len(words.sizes) + 1)
    in_toxic = np.bincount(codes, weights=toxic[texts], minlength=len(words.sizes))
    in_clean = np.bincount(codes, weights=1 - toxic[texts], minlength=len(words.sizes))
    return np.log((in_toxic + 0.1) / (toxic.sum() + 1)) - np.log((in_clean + 1) / ((1 - toxic).sum() + 1))


def fit_toxicity_scorer(docs: DataFrame, labels: DataFrame) -> RecurrentScorer:
    """Learn from the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks with 1 or 0.

    About ``TEXTS_PER_LABEL`` ids of each label are chosen by a hash, and only their
    texts are fetched. Null texts and those of more than ``MAX_TRAINING_CHARS``
    characters are left out.
    """
    rows = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = rows.groupBy("toxic").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 30)) / (1 << 30)
    marked = rows.join(F.broadcast(counts), "toxic").where(chance * F.col("n") < TEXTS_PER_LABEL)
    texts = docs.select("doc_id", "text").where(F.length("text") <= MAX_TRAINING_CHARS)
    chosen = texts.join(F.broadcast(marked), "doc_id").select(chance.alias("chance"), "toxic", "text")
    sample = sorted(chosen.collect())
    model = RecurrentScorer()
    return model.fit([r.text for r in sample], np.array([r.toxic for r in sample], dtype=np.int64)) if sample else model


def score_toxicity(docs: DataFrame, model: RecurrentScorer, text_column: str = "text") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 in place of a column of that name, over all windows of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = F.pandas_udf(lambda texts: shared.value.score(texts), "double")
    return docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "score"), score(F.col(text_column)).alias("score"))
