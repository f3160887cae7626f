"""Toxicity scores of whole texts from a small recurrent network.

A text is read in overlapping windows of words. Each word enters as the vector of
the word itself plus one made from its runs of four bytes, so that unseen forms
of a known insult are recognised. A gated recurrent network reads the window in
both directions, attention picks out the words that matter, and the score of a
text is that of its worst window.

Only whole texts are labelled, not windows. Training therefore learns from the
window of a toxic text that currently scores highest, and from the highest and one
random window of a clean text. It runs in numpy on the driver, on a sample of
labelled texts whose size is a parameter.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.common import extended, map_batches, sampled_text

WINDOW, STRIDE = 32, 24
WORD_SLOTS, RUN_SLOTS = 1 << 15, 1 << 15
SIZE, HIDDEN = 8, 8  # of each input vector, and of each direction's state
#: Punctuation separates words.
SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Characters of texts that are read together.
BLOCK_CHARACTERS = 4_000_000


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().translate(SEPARATORS).split()


def window_starts(size: int) -> range:
    """Starts of the windows over ``size`` words; neighbours share WINDOW - STRIDE words."""
    return range(0, max(1, size - WINDOW + STRIDE), STRIDE)


def word_slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slot of each word; the slots of all runs of four bytes, and the word of each."""
    line = np.frombuffer(b"".join(b"<" + word + b">\0\0" for word in words), np.uint8)
    sizes = np.array([len(word) for word in words], np.int64)
    owner = np.repeat(np.arange(len(words)), sizes + 4)
    starts = np.flatnonzero(np.arange(len(line)) - np.repeat(np.cumsum(sizes + 4) - sizes - 4,
                                                            sizes + 4) <= np.maximum(
                                                                sizes - 2, 0)[owner])
    runs = sum(line[starts + i].astype(np.uint64) << np.uint64(8 * i) for i in range(4))
    runs = (runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 15)).astype(np.int64)
    return np.array([crc32(word) % WORD_SLOTS for word in words], np.int64), runs, owner[starts]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-x, 60)))


@dataclass
class Network:
    """Parameters by name.

    ``input``, ``bias`` and ``state`` hold both directions, and in each the update
    gate, the reset gate and the new state.
    """
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, random: np.random.Generator) -> "Network":
        def draw(*shape: int) -> np.ndarray:
            return random.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)

        def zeros(*shape: int) -> np.ndarray:
            return np.zeros(shape, np.float32)
        return cls({"words": zeros(WORD_SLOTS, SIZE), "runs": zeros(RUN_SLOTS, SIZE),
                    "input": draw(2, 3, 2 * SIZE, HIDDEN), "bias": zeros(2, 3, 1, HIDDEN),
                    "state": draw(2, 3, HIDDEN, HIDDEN), "attention": draw(2 * HIDDEN, 1)[:, 0],
                    "output": draw(2 * HIDDEN, 1)[:, 0], "prior": zeros(1)})

    def vectors(self, slots: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """The input vector of each word."""
        words, runs, owner = slots
        if not len(words):
            return np.zeros((0, 2 * SIZE), np.float32)
        total = np.add.reduceat(self.weights["runs"][runs],
                                np.searchsorted(owner, np.arange(len(words))))
        total /= np.sqrt(np.bincount(owner))[:, None]
        return np.concatenate([self.weights["words"][words], total], axis=1).astype(np.float32)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates: (2, 3, words + 1, HIDDEN).

        The last row stands for "no word": its update gate leaves the state as it is.
        """
        gates = np.zeros((2, 3, len(vectors) + 1, HIDDEN), np.float32)
        gates[:, :, :-1] = vectors @ self.weights["input"] + self.weights["bias"]
        gates[:, 0, -1] = 60
        return gates

    def read(self, gates: np.ndarray, index: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States (time, windows, 2 * HIDDEN); ``steps`` gets what the gradients need."""
        time, count = index.shape
        states = np.empty((time, count, 2 * HIDDEN), np.float32)
        for way in (0, 1):
            state = np.zeros((count, HIDDEN), np.float32)
            weights = self.weights["state"][way]
            for t in range(time) if way == 0 else reversed(range(time)):
                update, reset, given = (gate.take(index[t], axis=0, mode="wrap")
                                        for gate in gates[way])
                update = _sigmoid(update + state @ weights[0])
                reset = _sigmoid(reset + state @ weights[1])
                own = state @ weights[2]
                new = np.tanh(given + reset * own)
                if steps is not None:
                    steps.append((way, t, state, update, reset, new, own))
                state = new + update * (state - new)
                states[t, :, way * HIDDEN:(way + 1) * HIDDEN] = state
        return states

    def pool(self, states: np.ndarray, used: np.ndarray):
        """Attention over time, the pooled state and the score before the sigmoid."""
        weight = np.where(used, states @ self.weights["attention"], -1e9)
        weight = np.exp(weight - weight.max(axis=0)) * used
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return weight, pooled, pooled @ self.weights["output"] + self.weights["prior"][0]

    def scores(self, gates: np.ndarray, windows: np.ndarray, block: int = 2048) -> np.ndarray:
        """Scores from 0 to 1 of windows (windows, WINDOW) of word numbers; -1 is no word."""
        out = [np.zeros(0, np.float32)]
        for first in range(0, len(windows), block):
            index = np.ascontiguousarray(windows[first:first + block].T)
            out.append(_sigmoid(self.pool(self.read(gates, index), index >= 0)[2]))
        return np.concatenate(out)

    def gradients(self, slots: tuple, windows: np.ndarray, target: np.ndarray) -> dict:
        """Gradients of the cross-entropy of windows; ``slots`` describe their words."""
        own_weights, vectors, steps = self.weights, self.vectors(slots), []
        index = np.ascontiguousarray(windows.T)
        grad = {name: np.zeros_like(value) for name, value in own_weights.items()}
        states = self.read(self.project(vectors), index, steps)
        weight, pooled, logit = self.pool(states, index >= 0)
        error = ((_sigmoid(logit) - target) / len(target)).astype(np.float32)
        grad["prior"][0], grad["output"] = error.sum(), error @ pooled
        back = error[:, None] * own_weights["output"]
        drawn = np.einsum("tbh,bh->tb", states, back)
        drawn = weight * (drawn - (weight * drawn).sum(axis=0))
        grad["attention"] = np.einsum("tb,tbh->h", drawn, states)
        outer = weight[..., None] * back + drawn[..., None] * own_weights["attention"]
        inputs = np.zeros((2, 3, *index.shape, HIDDEN), np.float32)
        for way, t, before, update, reset, new, own in reversed(steps):
            if t == (len(index) - 1 if way == 0 else 0):  # the last step of this direction
                carried = np.zeros_like(before)
            total = carried + outer[t, :, way * HIDDEN:(way + 1) * HIDDEN]
            fresh = total * (1 - update) * (1 - new ** 2)
            parts = (total * (before - new) * update * (1 - update),
                     fresh * own * reset * (1 - reset), fresh * reset)
            carried = total * update
            for k, part in enumerate(parts):
                grad["state"][way, k] += before.T @ part
                carried = carried + part @ own_weights["state"][way, k].T
            inputs[way, 0, t], inputs[way, 1, t], inputs[way, 2, t] = *parts[:2], fresh
        order = np.argsort(index, axis=None, kind="stable")
        order = order[np.searchsorted(index.ravel()[order], 0):]  # without "no word"
        starts = np.searchsorted(index.ravel()[order], np.arange(len(vectors)))
        gates = np.add.reduceat(inputs.reshape(2, 3, -1, HIDDEN)[:, :, order], starts, axis=2)
        grad["bias"] = gates.sum(axis=2, keepdims=True)
        grad["input"] = vectors.T @ gates
        inputs = np.einsum("wkng,wkdg->nd", gates, own_weights["input"])
        words, runs, owner = slots
        np.add.at(grad["words"], words, inputs[:, :SIZE])
        share = 1 / np.sqrt(np.bincount(owner))
        np.add.at(grad["runs"], runs, (inputs[:, SIZE:] * share[:, None])[owner])
        return grad


def text_windows(numbers: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text's word numbers, filled up with -1."""
    if not len(numbers):
        return np.zeros((0, WINDOW), np.int64)
    starts = np.array(window_starts(len(numbers)))
    padded = np.append(numbers, np.full(WINDOW, -1))
    return padded[starts[:, None] + np.arange(WINDOW)]


def _runs_of(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the runs of some words, and their number for each word."""
    sizes = ends[words + 1] - ends[words]
    return np.repeat(ends[words] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


def _evidence(slots: Iterator[np.ndarray], toxic: np.ndarray, size: int) -> np.ndarray:
    """How much likelier each slot occurs in a toxic text, as a smoothed log ratio."""
    texts = np.zeros((2, size))
    for label, own in zip(toxic.astype(int), slots, strict=True):
        texts[label, np.unique(own)] += 1
    share = (texts + 0.5) / (np.bincount(toxic.astype(int), minlength=2)[:, None] + 1)
    ratio = np.clip(np.log(share[1] / share[0]), -1, 4)
    return np.where(texts.sum(axis=0) > 0, ratio, 0).astype(np.float32)


def train(texts: list[str], toxic: np.ndarray, epochs: int = 4, seed: int = 7) -> Network:
    """Fit the network to labelled texts; ``toxic`` is 1 or 0 for each."""
    random = np.random.default_rng(seed)
    network, known = Network.fresh(random), {}
    numbers = [np.array([known.setdefault(word, len(known)) for word in words_of(text)], np.int64)
               for text in texts]
    words, runs, owner = word_slots(list(known))
    ends = np.searchsorted(owner, np.arange(len(known) + 1))
    toxic = toxic.astype(np.float32)
    network.weights["words"][:, 0] = _evidence((words[x] for x in numbers), toxic, WORD_SLOTS)
    network.weights["runs"][:, 0] = _evidence(
        (runs[_runs_of(np.unique(x), ends)[0]] for x in numbers), toxic, RUN_SLOTS)
    windows = [text_windows(x) for x in numbers]
    everything, bounds = np.concatenate(windows), np.cumsum([0, *map(len, windows)])
    first = network.vectors((words, runs, owner))
    strength = np.append(np.maximum(first[:, 0], first[:, SIZE]), -9)
    score = np.sort(strength[everything], axis=1)[:, -3:].sum(axis=1)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    step = 0
    for epoch in range(epochs):
        if epoch:
            gates = network.project(network.vectors((words, runs, owner)))
            score = network.scores(gates, everything)
        chosen = []
        for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if b > a:
                chosen.append((a + int(score[a:b].argmax()), i))
                if not toxic[i]:
                    chosen.append((int(random.integers(a, b)), i))
        chosen = random.permutation(np.array(chosen))
        for start in range(0, len(chosen), 128):
            part = chosen[start:start + 128]
            used, index = np.unique(everything[part[:, 0]], return_inverse=True)
            index = index.reshape(len(part), WINDOW) - (used[0] < 0)
            used = used[used >= 0]
            own, sizes = _runs_of(used, ends)
            slots = words[used], runs[own], np.repeat(np.arange(len(used)), sizes)
            grad = network.gradients(slots, index, toxic[part[:, 1]])
            step += 1
            for name, value in grad.items():
                mean, square = moments[name]
                mean += 0.1 * (value - mean)
                square += 0.01 * (value ** 2 - square)
                rate = 0.01 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                network.weights[name] -= rate * mean / (np.sqrt(square) + 1e-7)
    return network


def score_texts(network: Network, texts: list[str]) -> np.ndarray:
    """The score of each text: that of its worst window, or 0 without words."""
    known: dict[bytes, int] = {}
    windows = [text_windows(np.array([known.setdefault(word, len(known))
                                      for word in words_of(text)], np.int64)) for text in texts]
    if not known:
        return np.zeros(len(texts))
    gates = network.project(network.vectors(word_slots(list(known))))
    scores = network.scores(gates, np.concatenate(windows))
    ends = np.cumsum([0, *map(len, windows)])
    return np.array([scores[a:b].max(initial=0) for a, b in zip(ends, ends[1:], strict=False)])


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    yield block


def is_held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for evaluation: a third of all, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learn(documents: DataFrame, labels: DataFrame, per_class: int = 1_500) -> Network | None:
    """Fit a network to up to ``per_class`` toxic and as many clean labelled texts.

    Held-out labels are never used. The texts are those whose ids hash lowest, a
    sample independent of their content. A very long text takes part with its first
    ``SAMPLED_CHARACTERS``, so the sample fits the driver. None if either class has no text.
    """
    usable = labels.where("doc_id IS NOT NULL").where(~is_held_out("doc_id"))
    order = F.xxhash64("doc_id")
    toxic, clean = (usable.where(F.col("toxic") == value).select("doc_id", "toxic")
                    .orderBy(order, "doc_id").limit(per_class) for value in (1, 0))
    rows = (documents.select("doc_id", sampled_text())
            .join(F.broadcast(toxic.union(clean)), "doc_id").collect())
    rows.sort(key=lambda row: (row.doc_id, row.text or ""))
    marks = np.array([row.toxic for row in rows])
    if len(set(marks)) < 2:
        return None
    return train([row.text or "" for row in rows], marks)


def score_documents(documents: DataFrame, network: Network | None,
                    threshold: float = 0.7) -> DataFrame:
    """(document, score, predicted): the whole input row, its score, and 1 from ``threshold`` on.

    Null and empty texts score 0, as does everything without a network.
    """
    sent = documents.sparkSession.sparkContext.broadcast(network)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text or "" for text in batch.column("document").field("text").to_pylist()]
        scores = np.zeros(len(texts))
        if sent.value:
            scores = np.concatenate([score_texts(sent.value, block) for block in _blocks(texts)])
        return pa.record_batch([batch.column("document"), pa.array(scores.astype(np.float64)),
                                pa.array((scores >= threshold).astype(np.int32))],
                               ["document", "score", "predicted"])
    rows = documents.select(F.struct("*").alias("document"))
    return map_batches(rows, run, extended(rows, score="double", predicted="int"))
