"""A small text classifier in NumPy: bidirectional gated recurrent units with attention pooling.

A word enters as the sum of its own hashed vector and the mean vector of its
character groups, so unseen forms of a known stem still count. Both directions
read a window of words, attention weighs the states, and a logistic unit scores
the window. A text's score is that of its highest window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from geoweave.llm.arrow_text import FOLD, Words, mix

BUCKETS = 1 << 15
WIDTH, HIDDEN, ATTENTION = 12, 8, 8
#: Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 16
#: Windows computed together.
TOGETHER = 4096


def new_model(seed: int = 0) -> dict[str, np.ndarray]:
    r = np.random.default_rng(seed)

    def normal(*shape, scale):
        return r.normal(0, scale, shape).astype(np.float32)
    return {"table": normal(2 * BUCKETS, WIDTH, scale=0.1), "attend": normal(2 * HIDDEN, ATTENTION, scale=0.3), "focus": normal(ATTENTION, scale=0.3),
            "out": normal(2 * HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32)} | {
                k: v for d in "fb" for k, v in ((f"in_{d}", normal(WIDTH, 3 * HIDDEN, scale=0.3)), (f"bias_{d}", np.zeros(3 * HIDDEN, np.float32)),
                                                (f"state_{d}", normal(HIDDEN, 3 * HIDDEN, scale=0.3)))}


class Lexicon:
    """The distinct words of a slice of texts with the table rows of their parts."""

    def __init__(self, words: Words):
        _, first, self.word = np.unique(words.hash, return_index=True, return_inverse=True)
        start, end = words.start[first], words.ends()[first]
        size = end - start
        self.begins = np.cumsum(size) - size
        at = np.arange(int(size.sum())) + np.repeat(start - self.begins, size)
        left = np.repeat(end, size) - at
        group = (at == np.repeat(start, size)).astype(np.uint64)
        for k in range(4):
            group <<= np.uint64(8)
            group |= np.where(left > k, FOLD[words.data[np.minimum(at + k, len(words.data) - 1)]], np.uint8(0))
        self.own = (words.hash[first] % np.uint64(BUCKETS)).astype(np.int64)
        self.groups = (mix(group) % np.uint64(BUCKETS)).astype(np.int32) + BUCKETS
        self.size = size

    def vectors(self, table: np.ndarray) -> np.ndarray:
        out = table[self.own]
        for a in range(0, len(out), TOGETHER):
            begins = self.begins[a:a + TOGETHER + 1]
            to = begins[-1] if len(begins) > TOGETHER else len(self.groups)
            parts = np.add.reduceat(table[self.groups[begins[0]:to]], begins[:TOGETHER] - begins[0])
            out[a:a + TOGETHER] += parts / self.size[a:a + TOGETHER, None].astype(np.float32)
        return out


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over all words: document, first word, and number of words of each."""
    count = np.diff(first)
    n = np.where(count > 0, np.maximum(-(-(count - WINDOW) // STRIDE), 0) + 1, 0)
    doc = np.repeat(np.arange(len(count)), n)
    start = first[doc] + STRIDE * (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n))
    return doc, start, np.minimum(first[doc + 1] - start, WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: dict, tokens: np.ndarray, here: np.ndarray, entry: dict[str, np.ndarray], trace: dict | None = None) -> np.ndarray:
    """Logits of windows. ``tokens`` and ``here`` (is there a word?) are WINDOW x n; ``entry`` has each word's input to both directions."""
    n, h = tokens.shape[1], HIDDEN
    states = np.empty((WINDOW, n, 2 * h), np.float32)
    for d, part, order in (("f", slice(0, h), range(WINDOW)), ("b", slice(h, 2 * h), range(WINDOW - 1, -1, -1))):
        state, recurrent = np.zeros((n, h), np.float32), model[f"state_{d}"]
        for t in order:
            x, s = entry[d][tokens[t]], state @ recurrent
            gates = _sigmoid(x[:, :2 * h] + s[:, :2 * h])
            new = np.tanh(x[:, 2 * h:] + gates[:, :h] * s[:, 2 * h:])
            after = (new + gates[:, h:] * (state - new)) * here[t][:, None]
            if trace is not None:
                trace[d, t] = state, gates, new, s[:, 2 * h:]
            state = states[t, :, part] = after
    seen = np.tanh(states @ model["attend"])
    weight = np.exp(seen @ model["focus"]) * here
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    if trace is not None:
        trace["pool"] = states, seen, weight, pooled
    return pooled @ model["out"] + model["bias"]


def gradients(model: dict, vectors: np.ndarray, here: np.ndarray, wrong: np.ndarray, trace: dict) -> tuple[dict, np.ndarray]:
    """Gradients of the parameters and of the word vectors (WINDOW x n x WIDTH), given those of the logits."""
    h, (states, seen, weight, pooled) = HIDDEN, trace["pool"]
    g = {"out": pooled.T @ wrong, "bias": wrong.sum(keepdims=True)}
    into = wrong[:, None] * model["out"]
    by_weight = np.einsum("nh,tnh->tn", into, states)
    focus = weight * (by_weight - (weight * by_weight).sum(axis=0))
    g["focus"] = np.einsum("tna,tn->a", seen, focus)
    attend = focus[:, :, None] * model["focus"] * (1 - seen ** 2)
    g["attend"] = np.einsum("tnh,tna->ha", states, attend)
    d_states = weight[:, :, None] * into + attend @ model["attend"].T
    d_vectors = np.zeros_like(vectors)
    for d, part, order in (("f", slice(0, h), range(WINDOW - 1, -1, -1)), ("b", slice(h, 2 * h), range(WINDOW))):
        recurrent, carry = model[f"state_{d}"], 0
        g[f"state_{d}"], inner = np.zeros_like(recurrent), np.zeros((*here.shape, 3 * h), np.float32)
        for t in order:
            state, gates, new, s = trace[d, t]
            reset, keep = gates[:, :h], gates[:, h:]
            d_after = (d_states[t, :, part] + carry) * here[t][:, None]
            d_new = d_after * (1 - keep) * (1 - new ** 2)
            inner[t] = np.concatenate([d_new * s * reset * (1 - reset), d_after * (state - new) * keep * (1 - keep), d_new], axis=1)
            through = np.concatenate([inner[t, :, :2 * h], d_new * reset], axis=1)
            g[f"state_{d}"] += state.T @ through
            carry = d_after * keep + through @ recurrent.T
        g[f"in_{d}"] = np.einsum("tnw,tng->wg", vectors, inner)
        g[f"bias_{d}"] = inner.sum(axis=(0, 1))
        d_vectors += inner @ model[f"in_{d}"].T
    return g, d_vectors


def _entry(model: dict, vectors: np.ndarray) -> dict[str, np.ndarray]:
    return {d: vectors @ model[f"in_{d}"] + model[f"bias_{d}"] for d in "fb"}


def _laid(word: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of windows as columns, and where there is one."""
    step = np.arange(WINDOW)[:, None]
    return word[np.minimum(start + step, len(word) - 1)], (step < size).astype(np.float32)


def window_logits(model: dict, lexicon: Lexicon, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    entry, out = _entry(model, lexicon.vectors(model["table"])), np.zeros(len(start), np.float32)
    for k in range(0, len(start), TOGETHER):
        out[k:k + TOGETHER] = forward(model, *_laid(lexicon.word, start[k:k + TOGETHER], size[k:k + TOGETHER]), entry)
    return out


def scores(model: dict, texts: pa.Array) -> np.ndarray:
    """Probability that each text is of the positive kind: that of its highest window; 0 for a text without words."""
    words, out = Words(texts), np.full(len(texts), -np.inf)
    if len(words.hash):
        doc, start, size = windows(words.first)
        np.maximum.at(out, doc, window_logits(model, Lexicon(words), start, size))
    return np.where(np.isinf(out), 0.0, _sigmoid(out))


def train(texts: list[str], labels: list[int], steps: int = 600, batch: int = 256, rate: float = 0.1, spread: int = 12, seed: int = 0) -> dict:
    """Fit a model to labelled texts in about ``steps`` updates.

    The first half of them learn from up to ``spread`` random windows of each text;
    later ones from the highest-scoring windows, which decide a text's score.
    """
    model, r = new_model(seed), np.random.default_rng(seed)
    squares = {k: np.full_like(v, 1e-4) for k, v in model.items()}
    words = Words(pa.array(texts, pa.string()))
    if not len(words.hash):
        return model
    lexicon, label = Lexicon(words), np.asarray(labels, np.float32)
    doc, start, size = windows(words.first)
    part_from = np.append(lexicon.begins, len(lexicon.groups))

    def update(name, gradient, rows=slice(None)):
        squares[name][rows] += gradient ** 2
        model[name][rows] -= rate * gradient / np.sqrt(squares[name][rows])
    done = 0
    while done < steps:
        wide = done < steps / 2
        by = r.random(len(doc)) if wide else -window_logits(model, lexicon, start, size)
        order = np.lexsort((by, doc))
        place = np.arange(len(doc)) - np.searchsorted(doc, doc)
        chosen = r.permutation(order[place < (spread if wide else 2 - (label[doc] > 0))])
        positive = max(1e-3, float(label[doc[chosen]].mean()))
        for a in range(0, len(chosen), batch):
            some, done = chosen[a:a + batch], done + 1
            tokens, here = _laid(lexicon.word, start[some], size[some])
            distinct, local = np.unique(tokens, return_inverse=True)
            local = local.reshape(tokens.shape)
            n = lexicon.size[distinct]
            parts = np.arange(int(n.sum())) + np.repeat(part_from[distinct] - (np.cumsum(n) - n), n)
            groups, share = lexicon.groups[parts], (1 / n).astype(np.float32)
            vectors = model["table"][lexicon.own[distinct]] + np.add.reduceat(model["table"][groups], np.cumsum(n) - n) * share[:, None]
            trace: dict = {}
            y = label[doc[some]]
            wrong = _sigmoid(forward(model, local, here, _entry(model, vectors), trace)) - y
            wrong *= np.where(y > 0, 0.5 / positive, 0.5 / max(1e-3, 1 - positive)) / len(some)
            g, d_tokens = gradients(model, vectors[local], here, wrong.astype(np.float32), trace)
            d_words = np.stack([np.bincount(local.ravel(), d_tokens[:, :, w].ravel(), len(distinct)) for w in range(WIDTH)], axis=1)
            rows = np.concatenate([lexicon.own[distinct], groups])
            d_rows = np.concatenate([d_words, np.repeat(d_words * share[:, None], n, axis=0)])
            touched, to = np.unique(rows, return_inverse=True)
            update("table", np.stack([np.bincount(to, d_rows[:, w], len(touched)) for w in range(WIDTH)], axis=1).astype(np.float32), touched)
            for name, gradient in g.items():
                update(name, gradient)
    return model
