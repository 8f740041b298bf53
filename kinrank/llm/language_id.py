"""Language of whole texts: a small two-way recurrent network labels every byte, documents pool the labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.llm.frames import column, map_texts

UNDETERMINED = "und"
#: Bytes read in one go; the network starts afresh in each window.
WINDOW = 64


def has_letter(text: str) -> bool:
    """Whether ``text`` has a letter of any script; signs such as ½ and ② are none."""
    return any(map(str.isalpha, text))


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """True for the fixed fifth of documents that the network never learns from; false for a null id."""
    return F.coalesce(F.crc32(column(id_col).cast("string")) % folds == 0, F.lit(False))


def read_bytes(inputs: np.ndarray, recurrent: np.ndarray, x: np.ndarray, tape: list | None = None) -> np.ndarray:
    """States ``(time, units, batch)`` of gated recurrent units after each byte of ``x`` (time, batch).

    ``inputs`` holds what each byte adds to the update gate, the reset gate and
    the candidate, ``recurrent`` what the last state adds. ``tape`` receives
    what the backward pass needs.
    """
    units = recurrent.shape[1]
    h = np.zeros((units, x.shape[1]), np.float32)
    states = np.empty((len(x), *h.shape), np.float32)
    for t, now in enumerate(x):
        a, u = inputs.take(now, axis=1), recurrent @ h
        gates, c = a[:2 * units], a[2 * units:]
        gates += u[:2 * units]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        z, r = gates[:units], gates[units:]
        c += r * u[2 * units:]
        np.tanh(c, out=c)
        if tape is not None:
            tape.append((h, z, r, c, u[2 * units:]))
        h = np.subtract(h, c, out=states[t])
        h *= z
        h += c
    return states


def unread(recurrent: np.ndarray, x: np.ndarray, tape: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of ``inputs`` and ``recurrent`` by backpropagation through time, given those of the states."""
    d_recurrent, d_all = np.zeros_like(recurrent), []
    d = np.zeros_like(slope[0])
    for t in reversed(range(len(x))):
        h, z, r, c, u = tape[t]
        d = d + slope[t]
        d_c = d * (1 - z) * (1 - c * c)
        d_z, d_r = d * (h - c) * z * (1 - z), d_c * u * r * (1 - r)
        d_u = np.concatenate([d_z, d_r, d_c * r])
        d_recurrent += d_u @ h.T
        d_all.append(np.concatenate([d_z, d_r, d_c]))
        d = d * z + recurrent.T @ d_u
    flat, codes = np.concatenate(d_all, axis=1), x[::-1].ravel()
    return np.stack([np.bincount(codes, row, 256) for row in flat]).astype(np.float32), d_recurrent


@dataclass(frozen=True)
class ByteLabeller:
    """Weights of the network: each direction's ``inputs`` and ``recurrent``, and one output row per language."""

    languages: tuple[str, ...]
    weights: tuple[np.ndarray, ...]  # inputs and recurrent forwards, the same backwards, output, bias

    def shares(self, x: np.ndarray, tapes: tuple[list, list] | None = None) -> tuple[np.ndarray, ...]:
        """Probability ``(time, language, batch)`` of every byte of ``x``, and the states of both directions."""
        w = self.weights
        ahead = read_bytes(w[0], w[1], x, tapes and tapes[0])
        back = read_bytes(w[2], w[3], x[::-1], tapes and tapes[1])[::-1]
        units = ahead.shape[1]
        p = w[4][:, :units] @ ahead
        p += w[4][:, units:] @ back
        p += w[5]
        np.exp(p, out=p)
        p /= p.sum(axis=1, keepdims=True)
        return p, ahead, back

    def pooled(self, texts: list[bytes], windows_at_once: int = 4096) -> np.ndarray:
        """Mean probability of each language over all bytes of each text; texts must not be empty."""
        sizes = np.array([len(t) for t in texts])
        count = -(-sizes // WINDOW)
        owner, first = np.repeat(np.arange(len(texts)), count), np.cumsum(count) - count
        padded = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, count.tolist(), strict=True)),
                               np.uint8).reshape(-1, WINDOW)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(padded), windows_at_once):
            own = owner[at:at + windows_at_once]
            used = np.minimum(sizes[own] - (np.arange(at, at + len(own)) - first[own]) * WINDOW, WINDOW)
            p, *_ = self.shares(np.ascontiguousarray(padded[at:at + windows_at_once].T))
            if used.min() < WINDOW:
                p *= (np.arange(WINDOW)[:, None] < used)[:, None]
            np.add.at(total, own, p.sum(axis=0).T)
        return total / sizes[:, None]


def train_labeller(texts: list[bytes], languages: list[str], units: int = 6, steps: int = 300, batch: int = 256,
                   rate: float = 0.02, seed: int = 5) -> ByteLabeller:
    """A network trained on windows drawn from ``texts``, each language as often as any other."""
    rng = np.random.default_rng(seed)
    names = tuple(sorted(set(languages)))
    texts = [t.ljust(WINDOW, b"\0") for t in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts, label = np.cumsum(sizes) - sizes, np.array([names.index(x) for x in languages])
    members = [np.flatnonzero(label == k) for k in range(len(names))]

    def normal(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    weights = [normal(3 * units, 256, scale=0.3), normal(3 * units, units, scale=0.3),
               normal(3 * units, 256, scale=0.3), normal(3 * units, units, scale=0.3),
               normal(len(names), 2 * units, scale=0.3), np.zeros((len(names), 1), np.float32)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        truth = rng.integers(len(names), size=batch)
        rows = np.array([members[k][rng.integers(len(members[k]))] for k in truth])
        at = starts[rows] + (rng.random(batch) * (sizes[rows] - WINDOW + 1)).astype(int)
        x = data[at + np.arange(WINDOW)[:, None]]
        tapes: tuple[list, list] = [], []
        slope, ahead, back = ByteLabeller(names, tuple(weights)).shares(x, tapes)
        slope[:, truth, np.arange(batch)] -= 1
        slope /= slope.shape[0] * batch
        flat = slope.transpose(1, 0, 2).reshape(len(names), -1)
        both = np.concatenate([ahead, back], axis=1)
        d_states = weights[4].T @ slope
        grads = [*unread(weights[1], x, tapes[0], d_states[:, :units]),
                 *unread(weights[3], x[::-1], tapes[1], d_states[::-1, units:]),
                 flat @ both.transpose(1, 0, 2).reshape(2 * units, -1).T, flat.sum(axis=1, keepdims=True)]
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, grads, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= now * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return ByteLabeller(names, tuple(weights))


def fit_languages(docs: DataFrame, texts_per_language: int = 400, excerpt_chars: int = 1024, seed: int = 3) -> ByteLabeller | None:
    """A network that knows every language of the labelled documents, or None if there are none.

    It learns from excerpts of about ``texts_per_language`` documents of each
    language, drawn by a hash of the id; held-out documents are left out.
    """
    usable = docs.where(~held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["n"] for r in docs.where(
        ~held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull()).groupBy("lang").agg(
            F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(min(1.0, texts_per_language / n))) for lang, n in counts.items()))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000))
    start = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1)
    rows = sorted((r["lang"], r["part"]) for r in usable.where(draw < share * 1_000_000).select(
        "lang", F.substring("text", (start + 1).cast("int"), F.lit(excerpt_chars)).alias("part")).collect())
    return train_labeller([part.encode() for _, part in rows], [lang for lang, _ in rows]) if rows else None


def predict_languages(docs: DataFrame, labeller: ByteLabeller | None, keep: list[str], text_col: str = "text",
                      names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The ``keep`` columns of every row with its language and that language's mean probability over all bytes.

    Texts that are null or hold no letter, and all texts if there is no
    network, get ``und`` and 0. Nothing but the text is looked at.
    """
    def start():
        def predict(texts):
            lang, score = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            rows = [i for i, t in enumerate(texts) if labeller and t and has_letter(t.decode("utf-8", "replace"))]
            if rows:
                shares = labeller.pooled([texts[i] for i in rows])
                for i, best, p in zip(rows, shares.argmax(axis=1), shares.max(axis=1), strict=True):
                    lang[i], score[i] = labeller.languages[best], min(1.0, float(p))
            return [lang, score]

        return predict

    return map_texts(docs, text_col, keep, f"`{names[0]}` string, `{names[1]}` double", start)
