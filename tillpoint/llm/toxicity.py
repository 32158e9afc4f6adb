"""Toxicity scores from a string-kernel support vector machine with Nyström landmarks.

The kernel compares words by their common subsequences of four characters, word borders
included. A subsequence may skip one character, at a lower weight, so an insult with an
inserted or changed character stays close to the plain one, and stems match under any
ending. Separated letters ("s p a c e d") are joined before words are compared.

The kernel has an explicit feature map of fixed size. Landmark words span the space that the
machine is trained in; its weight vector is carried back to the features, so that scoring a
word is a handful of table lookups, whatever the number of landmarks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tillpoint.llm.training import Calibration
from tillpoint.llm.words import blocks, text_buffers

# Characters fall into 32 classes: 0 for what separates words, 1 to 26 for letters (digits
# and signs that stand for a letter count as it), 27 to 31 for the bytes of other letters.
_CLASSES = np.zeros(256, dtype=np.int32)
_CLASSES[ord("a"):ord("z") + 1] = np.arange(1, 27)
_CLASSES[ord("A"):ord("Z") + 1] = np.arange(1, 27)
for _sign, _letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}.items():
    _CLASSES[ord(_sign)] = ord(_letter) - 96
_CLASSES[0x80:] = 27 + np.arange(128) % 5
_FEATURES = 32 ** 4
_GAP = 0.5
_CLEAR = 20.0  # log-likelihood gain from which a stem counts as typical of toxic texts
_SPELLED_OUT = re.compile(r"(?<![^\W_])[^\W\d_]([ .*_-])[^\W\d_](?:\1[^\W\d_])+(?![^\W_])")


def join_spelled_out(text: str) -> str:
    """Joins runs of three or more single letters: "l.o.s.e.r" becomes "loser"."""
    return _SPELLED_OUT.sub(lambda m: m[0].replace(m[1], ""), text)


def _sequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """(feature index at each position, weight) for whole and gapped runs of four characters.

    Index 0 marks positions where no run begins: its characters leave the word.
    """
    a, b, c, d, e = (codes[k:len(codes) - 4 + k] for k in range(5))
    code = lambda w, x, y, z: (((w << 5 | x) << 5 | y) << 5) | z
    inner = (b > 0) & (c > 0)
    yield np.where(inner, code(a, b, c, d), 0), 1.0
    inner &= d > 0
    for run in ((a, b, c, e), (a, b, d, e), (a, c, d, e)):
        yield np.where(inner, code(*run), 0), _GAP


def _word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of the border before each word, word length)."""
    word = codes > 0
    starts = np.flatnonzero(word[1:] & ~word[:-1])
    ends = np.flatnonzero(word[:-1] & ~word[1:])
    return starts, ends - starts


def _norms(lengths: np.ndarray) -> np.ndarray:
    """The length of a word's feature vector, taking its runs as different."""
    return np.sqrt(np.maximum(lengths - 1, 1) + 3 * _GAP ** 2 * np.maximum(lengths - 2, 0))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(character classes, border before each word, word length) of words set apart by one separator."""
    data = [w.encode() for w in words]
    lengths = np.array([len(w) for w in data], dtype=np.int64)
    codes = np.concatenate([[0], _CLASSES[np.frombuffer(b" ".join(data), np.uint8)], [0, 0, 0, 0]])
    return codes, np.cumsum(lengths + 1) - lengths - 1, lengths


def word_features(words: list[str], columns: np.ndarray) -> np.ndarray:
    """The normalised feature vectors of some words, one row each (for training only).

    `columns` gives the column of each feature; column 0 gathers what is to be left out.
    """
    codes, starts, lengths = _codes(words)
    out = np.zeros((len(words), int(columns.max()) + 1), dtype=np.float32)
    word = np.repeat(np.arange(len(words)), lengths + 1)
    for index, weight in _sequences(codes):
        np.add.at(out, (word, columns[index[:len(word)]]), np.float32(weight))
    out[:, 0] = 0
    return out / _norms(lengths)[:, None].astype(np.float32)


@dataclass
class ToxicityModel:
    """Feature weights, bias and calibration of a trained machine (4 MB)."""

    weights: np.ndarray
    bias: float
    calibration: Calibration | None = None

    def margins(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's distance from the machine's border; above 0 means toxic."""
        values = np.zeros(len(codes) - 4, dtype=np.float32)
        for index, weight in _sequences(codes):
            values += np.float32(weight) * self.weights[index]
        return np.add.reduceat(values, starts) / _norms(lengths) + self.bias

    def text_features(self, column: pa.Array) -> np.ndarray:
        """Per text: its two highest word margins and the log of its number of words."""
        data, bounds = text_buffers(column)
        n = len(column)
        # One separator before each text and four after the last keep words apart.
        codes = np.zeros(int(bounds[-1] - bounds[0]) + n + 4, dtype=np.int32)
        body = np.arange(bounds[0], bounds[-1])
        texts = np.repeat(np.arange(n), np.diff(bounds))
        codes[body - bounds[0] + texts + 1] = _CLASSES[data[bounds[0]:bounds[-1]]]
        starts, lengths = _word_spans(codes)
        out = np.full((n, 3), -3.0)
        first = np.searchsorted(starts, bounds[:-1] - bounds[0] + np.arange(n))
        counts = np.diff(np.append(first, len(starts)))
        out[:, 2] = np.log1p(counts)
        if len(starts) == 0:
            return out
        margins = self.margins(codes, starts, lengths)
        filled = np.flatnonzero(counts)
        best = np.maximum.reduceat(margins, first[filled])
        out[filled, 0] = best
        at_best = margins == np.repeat(best, counts[filled])
        place = np.where(at_best, np.arange(len(margins)), len(margins))
        margins[np.minimum.reduceat(place, first[filled])] = -3.0
        out[filled, 1] = np.maximum.reduceat(margins, first[filled])
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return self.calibration(self.text_features(column))


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", join_spelled_out(text).lower())


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; the last column is the bias."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        active = y * (x @ w) < 1
        a = x[active] * cost[active][:, None]
        after = np.linalg.solve(a.T @ x[active] + 1e-2 * np.eye(len(w)), a.T @ y[active])
        if np.allclose(after, w, atol=1e-6):
            break
        w = after
    return w


def _stems(word: str) -> set[str]:
    return {word, *(word[:k] for k in range(4, len(word)))}


def train(rows: list[tuple[str, int]], landmarks: int = 768, rounds: int = 4) -> ToxicityModel:
    """Learns from labelled texts (1: toxic) which words make a text toxic.

    Labels are given per text, so toxic words are looked for first: those with a stem that
    toxic texts hold far more often than chance allows, and at least half as clearly as the
    text's clearest one (the words of copied texts would pass too). Texts with the same words
    count once. The machine then learns these words against
    words of clean texts. In each round the clean words that it wrongly finds toxic are added,
    counted by the texts that hold them.
    """
    texts = sorted({(tuple(sorted(set(_words(t)))), y) for t, y in rows})
    toxic = [w for w, y in texts if y == 1 and w]
    clean = [w for w, y in texts if y == 0 and w]
    if not toxic or not clean:
        model = ToxicityModel(np.zeros(_FEATURES, np.float32), 0.0)
        model.calibration = Calibration(np.zeros((2, 3)), np.full(2, float(bool(toxic))))
        return model
    seen_toxic, seen_clean = (Counter(s for words in group for s in set().union(*map(_stems, words))) for group in (toxic, clean))

    def evidence(word: str) -> float:
        return max(seen_toxic[s] * np.log((seen_toxic[s] + 0.1) / len(toxic) / (seen_clean[s] + 0.5) * len(clean))
                   for s in _stems(word))

    typical = {w: evidence(w) for w in set().union(*toxic)}
    best = [max(typical[w] for w in words) for words in toxic]
    bad = Counter(w for words, top in zip(toxic, best, strict=True) for w in words if typical[w] > max(_CLEAR, top / 2))
    bad = bad or Counter(max(words, key=lambda w: (typical[w], w)) for words in toxic)
    held = Counter(w for words in clean for w in words)
    vocabulary = sorted(held)
    rng = np.random.default_rng(7)
    good = {vocabulary[i] for i in rng.permutation(len(vocabulary))[:4000]}
    all_codes = _codes(vocabulary)
    number = {w: i for i, w in enumerate(vocabulary)}
    numbers = [np.array([number[w] for w in words]) for words in clean]
    common = [w for w, _ in bad.most_common(landmarks // 2)]
    marks = sorted({*common, *sorted(good)[:landmarks - len(common)]})
    columns = np.zeros(_FEATURES, dtype=np.int64)
    used = np.unique(np.concatenate([index for index, _ in _sequences(_codes(marks)[0])]))
    used = used[used > 0]
    columns[used] = np.arange(1, len(used) + 1)
    spanned = word_features(marks, columns)
    values, vectors = np.linalg.eigh((spanned @ spanned.T).astype(np.float64))
    kept = values > 1e-4 * values[-1]
    project = spanned.T @ (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    for _ in range(rounds):
        words = [*sorted(bad), *sorted(good)]
        x = np.vstack([word_features(words[i:i + 1000], columns) @ project for i in range(0, len(words), 1000)])
        x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
        y = np.array([1.0] * len(bad) + [-1.0] * len(good))
        cost = np.array([*(bad[w] / len(toxic) for w in sorted(bad)), *(held[w] / len(clean) for w in sorted(good))])
        w = _machine(x, y, 1000 * cost)
        model = ToxicityModel(np.zeros(_FEATURES, np.float32), float(w[-1]))
        model.weights[used] = (project @ w[:-1].astype(np.float32))[1:]
        margins = model.margins(*all_codes)
        good |= {vocabulary[k[np.argmax(margins[k])]] for k in numbers}
    features = np.vstack([model.text_features(pa.array([" ".join(w) for w in group])) for group in (toxic, clean)])
    model.calibration = Calibration(features, np.array([1.0] * len(toxic) + [0.0] * len(clean)))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Adds a toxicity score between 0 and 1 to each row, from its whole text.

    Null and empty texts get the score of a text without words. Other columns pass through;
    one already named like the score is replaced.
    """
    kept = documents.drop(score)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size, 4 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            column = block.column(text)
            joined = pa.array([t and join_spelled_out(t) for t in column.to_pylist()], pa.string())
            yield block.append_column(score, pa.array(shared.value.score(joined)))

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(score, DoubleType())]))
