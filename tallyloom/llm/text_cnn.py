"""A small convolutional text classifier, trained and applied with numpy.

A word's vector is the sum of hashed embeddings of the word and its beginnings,
so unseen endings of a known stem still count.  Filters of several widths slide
over the word vectors; the largest output of each filter over the whole text
feeds a logistic output.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

BUCKETS = 1 << 20
DIMENSION = 4
WIDTHS = (1, 2, 3)
FILTERS = 4
PREFIXES = (4, 5)
PIECES = 1 + len(PREFIXES)
PUNCTUATION = ".,;:!?\"'()[]"
CACHED_WORDS = 300_000
EDGE = max(WIDTHS) - 1


def piece_buckets(word: bytes) -> tuple[int, ...]:
    """Buckets of a word and of its beginnings; 0 belongs to no piece."""
    text = word.decode("utf-8", "replace").lower().strip(PUNCTUATION)
    pieces = [f"={text}", *(text[:n] if len(text) >= n else "" for n in PREFIXES)]
    return tuple(zlib.crc32(p.encode()) % (BUCKETS - 1) + 1 if p else 0 for p in pieces)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class TextCnn:
    """The weights; ``shift`` moves the output so that 0.5 separates the classes best."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def parameters(self) -> np.ndarray:
        """All trained numbers in rows of ``DIMENSION``: the embeddings first, by bucket."""
        others = np.concatenate([*(k.ravel() for k in self.filters.values()), self.weights, [self.bias]])
        others = np.resize(others, (-(-len(others) // DIMENSION), DIMENSION))
        return np.concatenate([self.embeddings, others.astype(np.float32)])

    def changed(self, rows: np.ndarray, by: np.ndarray) -> TextCnn:
        """A copy with ``by`` added to the given rows of the parameters."""
        values = self.parameters()
        values[rows] += np.asarray(by, np.float32)
        others, filters, at = values[BUCKETS:].ravel(), {}, 0
        for width, kernel in self.filters.items():
            filters[width] = others[at : at + kernel.size].reshape(kernel.shape).copy()
            at += kernel.size
        end = at + len(self.weights)
        return TextCnn(values[:BUCKETS], filters, others[at:end].astype(float), float(others[end]))

    def pooled(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest output of each filter, and where its window begins."""
        best, place = [], []
        for width, kernel in self.filters.items():
            outputs = vectors @ kernel.transpose(1, 0, 2).reshape(DIMENSION, -1)
            best_of_width, at = strongest(outputs, width)
            best.append(best_of_width)
            place.append(at)
        return np.concatenate(best), np.concatenate(place)


def strongest(outputs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum over all windows; ``outputs`` has ``FILTERS`` columns per place in the window."""
    n = len(outputs) - width + 1
    total = outputs[:n, :FILTERS]
    for k in range(1, width):
        total = total + outputs[k : n + k, k * FILTERS : (k + 1) * FILTERS]
    at = total.argmax(axis=0)
    return total[at, np.arange(FILTERS)], at


def text_pieces(text: bytes, known: dict[bytes, tuple[int, ...]]) -> np.ndarray:
    """Buckets of the pieces of each word, with padding; ``known`` remembers those of words."""
    words = text.lower().split()
    for word in words:
        if word not in known:
            known[word] = piece_buckets(word)
    own = np.zeros((len(words) + 2 * EDGE, PIECES), np.int32)
    own[EDGE : EDGE + len(words)] = np.array([known[w] for w in words], np.int32).reshape(-1, PIECES)
    return own


def count_pieces(texts: Iterable[tuple[bytes, int]]) -> np.ndarray:
    """How many texts of class 0 and 1 hold each piece; the padding, bucket 0, is in all of them."""
    typical, known = np.zeros((2, BUCKETS)), {}
    for text, label in texts:
        if len(known) > CACHED_WORDS:
            known.clear()
        typical[int(label), np.unique(text_pieces(text, known))] += 1
    return typical


def initial(typical: np.ndarray, seed: int = 0) -> TextCnn:
    """Weights to start from, by ``count_pieces``: the first dimension says how typical of class 1 a piece is."""
    rng = np.random.default_rng(seed)
    share = typical[1, 0] / typical[:, 0].sum()
    prior = 5.0
    odds = np.log((typical[1] + prior * share) / share) - np.log((typical[0] + prior * (1 - share)) / (1 - share))
    embeddings = np.zeros((BUCKETS, DIMENSION), np.float32)
    known = typical.sum(axis=0) > 0
    embeddings[known] = 0.05 * rng.standard_normal((int(known.sum()), DIMENSION), np.float32)
    embeddings[known, 0] = odds[known] / PIECES
    embeddings[0] = 0
    filters = {w: rng.normal(0, 0.1, (w, DIMENSION, FILTERS)).astype(np.float32) for w in WIDTHS}
    for width, kernel in filters.items():
        kernel[:, 0] += 1 / width
    return TextCnn(embeddings, filters, np.full(len(WIDTHS) * FILTERS, 0.1))


def train(
    texts: list[bytes], labels: np.ndarray, epochs: int = 3, rate: float = 0.05, seed: int = 0,
    start: TextCnn | None = None, share: float | None = None,
) -> TextCnn:
    """Fit by AdaGrad, one text at a time.

    Both classes weigh the same.  Only the windows that won the pooling pass
    an error on to filters and embeddings.  If the texts are a part of more,
    ``start`` has the initial weights for all, and ``share`` is that of class 1.
    """
    rng = np.random.default_rng(seed)
    known: dict[bytes, tuple[int, ...]] = {}
    pieces = [text_pieces(text, known) for text in texts]
    share = labels.mean() if share is None else share
    model = start.changed(np.zeros(0, int), 0) if start else initial(count_pieces(zip(texts, labels)), seed)
    model.bias = -float(np.mean([model.weights @ np.maximum(model.pooled(model.embeddings[p].sum(axis=1))[0], 0) for p in pieces]))
    seen = {w: np.full(k.shape, 1e-2) for w, k in model.filters.items()}
    seen_rows, seen_weights, seen_bias = np.full(BUCKETS, 1e-2), np.full(len(model.weights), 1e-2), 1e-2
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            vectors = model.embeddings[pieces[i]].sum(axis=1)
            best, place = model.pooled(vectors)
            active = np.maximum(best, 0)
            error = sigmoid(model.weights @ active + model.bias) - labels[i]
            error *= 0.5 / (share if labels[i] else 1 - share)
            back = error * model.weights * (best > 0)
            step = error * active
            seen_weights += step**2
            seen_bias += error**2
            model.weights = model.weights - rate * step / np.sqrt(seen_weights)
            model.bias -= rate * error / np.sqrt(seen_bias)
            for n, (width, kernel) in enumerate(model.filters.items()):
                own = slice(n * FILTERS, (n + 1) * FILTERS)
                window = place[own][:, None] + np.arange(width)  # filter, place in the window
                change = np.einsum("f,fkd->kdf", back[own], vectors[window])
                rows = pieces[i][window].reshape(-1, PIECES)
                towards = np.einsum("f,kdf->fkd", back[own], kernel).reshape(-1, DIMENSION)
                seen[width] += change**2
                kernel -= rate * change / np.sqrt(seen[width])
                np.add.at(seen_rows, rows, (towards**2).mean(axis=1)[:, None])
                np.add.at(model.embeddings, rows, -rate * towards[:, None] / np.sqrt(seen_rows[rows])[..., None])
                model.embeddings[0] = 0
    return model


class Scorer(dict):
    """Applies a model; remembers the filter outputs of the words it has seen.

    As a dictionary it gives the row of a word in the table of outputs.
    """

    def __init__(self, model: TextCnn):
        super().__init__()
        self.model = model
        self.kernel = np.concatenate([k.transpose(1, 0, 2).reshape(DIMENSION, -1) for k in model.filters.values()], axis=1)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.outputs, self.new = np.zeros((1, self.kernel.shape[1]), np.float32), []

    def __missing__(self, word: bytes) -> int:
        self[word] = row = len(self.outputs) + len(self.new)
        self.new.append(piece_buckets(word))
        return row

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of class 1 for each text."""
        if len(self) > CACHED_WORDS:
            self.forget()
        edge = [0] * EDGE
        rows = [np.array([*edge, *map(self.__getitem__, t.lower().split()), *edge]) for t in texts]
        if self.new:
            vectors = self.model.embeddings[np.array(self.new)].sum(axis=1)
            self.outputs, self.new = np.concatenate([self.outputs, vectors @ self.kernel]), []
        return sigmoid(np.array([self.logit(own) for own in rows]) - self.model.shift)

    def logit(self, rows: np.ndarray) -> float:
        outputs, best, at = self.outputs[rows], [], 0
        for width in WIDTHS:
            best.append(strongest(outputs[:, at : at + width * FILTERS], width)[0])
            at += width * FILTERS
        return float(self.model.weights @ np.maximum(np.concatenate(best), 0) + self.model.bias)


def best_threshold(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | int = 1) -> float:
    """The middle of the gap between scores that gives the best F1 for class 1; each counts ``counts`` times."""
    order = np.argsort(-scores)
    counts = np.broadcast_to(counts, labels.shape)
    ranked, hits = scores[order], np.cumsum((labels * counts)[order])
    f1 = 2 * hits / (np.cumsum(counts[order]) + hits[-1])
    f1[:-1][ranked[:-1] == ranked[1:]] = -1  # equal scores fall on one side
    at = int(f1.argmax())
    return float((ranked[at] + ranked[at + 1]) / 2 if at + 1 < len(ranked) else ranked[at])
