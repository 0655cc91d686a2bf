"""A gated recurrent language model over words, trained by truncated backpropagation.

The next word is predicted in two steps: its class from the state, then the word
within its class. The most frequent words have a place of their own; all others
share classes by their endings, inside which a word's share is its smoothed
count. So every word, known or not, has a probability.

This module is the model alone, on numpy arrays; ``scoring`` runs it over tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNITS = 24
CLASS_WORDS = 64
FREQUENT_CLASSES = 32
ENDING_CLASSES = 64
WORDS = CLASS_WORDS * FREQUENT_CLASSES
CLASSES = FREQUENT_CLASSES + ENDING_CLASSES

# Words after which gradients are cut; the state is carried on.
WINDOW = 32

# Updates that a copy of the model should at least get, and bounds of the number of
# streams it reads at once; more streams cost less time a word but leave fewer updates.
UPDATES = 150
FEWEST_STREAMS, MOST_STREAMS = 32, 512

# Words whose probabilities are computed at once, few enough for a processor's cache.
BLOCK = 4_096

SHAPES = {
    "inputs": (WORDS + ENDING_CLASSES, 3 * UNITS),
    "recur": (UNITS, 3 * UNITS),
    "classes": (UNITS, CLASSES),
    "class_bias": (CLASSES,),
    "words": (FREQUENT_CLASSES, UNITS, CLASS_WORDS),
    "word_bias": (FREQUENT_CLASSES, CLASS_WORDS),
}


# Sums of weights up to which exponentials of 32-bit logits can neither overflow nor all vanish.
SAFE_WEIGHTS = 40


def _softmax_parts(logits: np.ndarray, target: np.ndarray, safe: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of each row's target, exponentials of the row, and their sum; overwrites ``logits``.

    ``safe`` tells that no row is far from zero, so that its greatest value need not be taken off first.
    """
    if not safe:
        logits -= logits.max(axis=1, keepdims=True)
    wanted = logits[np.arange(len(target)), target]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    return wanted - np.log(total), logits, total


def _softmax_error(logits: np.ndarray, target: np.ndarray, safe: bool) -> tuple[float, np.ndarray]:
    """Summed negative log-probability of each row's target, and its gradient by the logits."""
    found, error, total = _softmax_parts(logits, target, safe)
    error *= (1 / total)[:, None]
    error[np.arange(len(target)), target] -= 1
    return -float(found.sum()), error


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function; overwrites ``x``."""
    np.negative(x, out=x)
    np.exp(np.minimum(x, 80, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


@dataclass
class Model:
    """Parameters by name, as 32-bit arrays of the shapes in :data:`SHAPES`."""

    values: dict[str, np.ndarray]

    @classmethod
    def start(cls, word_counts: np.ndarray, ending_counts: np.ndarray) -> Model:
        """A model that knows only how frequent words and endings are."""
        random = np.random.default_rng(1)
        values = {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in SHAPES.items()}
        counts = np.zeros(WORDS)
        counts[: len(word_counts)] = word_counts
        counts = counts.reshape(FREQUENT_CLASSES, CLASS_WORDS)
        with np.errstate(divide="ignore"):
            values["word_bias"] = np.maximum(np.log(counts), -30).astype(np.float32)
        totals = np.concatenate([counts.sum(axis=1), ending_counts + 0.5])
        values["class_bias"] = np.log(np.maximum(totals, 1e-9)).astype(np.float32)
        values["classes"] *= 0.1
        values["words"] *= 0.1
        return cls(values)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.values[name].ravel() for name in SHAPES])

    @classmethod
    def from_flat(cls, flat: np.ndarray) -> Model:
        values, start = {}, 0
        for name, shape in SHAPES.items():
            size = int(np.prod(shape))
            values[name] = flat[start : start + size].reshape(shape).astype(np.float32)
            start += size
        return cls(values)

    def step(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after one more symbol of each sequence, and what its gradient needs.

        Inside, each unit's values lie side by side, which makes the many small steps faster.
        """
        state = state.T
        given = np.ascontiguousarray(self.values["inputs"].take(symbols, axis=0).T)
        held = self.values["recur"].T @ state
        gates = _sigmoid(given[: 2 * UNITS] + held[: 2 * UNITS])
        keep, reset, held = gates[:UNITS], gates[UNITS:], held[2 * UNITS :]
        new = reset * held
        new += given[2 * UNITS :]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after.T, (state, keep, reset, new, held)

    def _biases(self) -> tuple[np.ndarray, np.ndarray, bool]:
        """Biases of classes and words with the greatest at zero, and whether all logits stay near them."""
        classes, words = self.values["class_bias"], self.values["word_bias"]
        reach = max(np.abs(self.values["classes"]).sum(axis=0).max(), np.abs(self.values["words"]).sum(axis=1).max())
        return classes - classes.max(), words - words.max(axis=1, keepdims=True), bool(reach < SAFE_WEIGHTS)

    def log_probabilities(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Natural log of each symbol's probability given the state before it."""
        class_bias, word_bias, safe = self._biases()
        order = np.argsort(symbols.astype(np.int16), kind="stable")
        result = np.empty(len(symbols))
        for start in range(0, len(order), BLOCK):
            block = order[start : start + BLOCK]
            own, target = states.take(block, axis=0), symbols[block]
            logits = own @ self.values["classes"]
            logits += class_bias
            found = _softmax_parts(logits, symbol_classes(target), safe)[0]
            bounds = np.searchsorted(target, np.arange(FREQUENT_CLASSES + 1) * CLASS_WORDS)
            for k in np.flatnonzero(np.diff(bounds)):
                rows = slice(bounds[k], bounds[k + 1])
                logits = own[rows] @ self.values["words"][k]
                logits += word_bias[k]
                found[rows] += _softmax_parts(logits, target[rows] % CLASS_WORDS, safe)[0]
            result[block] = found
        return result

    def gradients(self, state: np.ndarray, symbols: np.ndarray, fresh: np.ndarray) -> tuple[float, dict, np.ndarray]:
        """Loss, gradients and last state over a window of (time x sequence) symbols.

        ``fresh`` marks the symbols that begin a text, before which the state is cleared.
        """
        time, width = symbols.shape
        kept, states = [], np.empty((time, width, UNITS), np.float32)
        for t in range(time):
            if fresh[t].any():
                state = state.copy(order="K")
                state[fresh[t]] = 0
            states[t] = state
            state, needed = self.step(state, symbols[t])
            kept.append(needed)

        # Sorted by symbol, the words of a class are neighbours, as are the places of a word.
        class_bias, word_bias, safe = self._biases()
        order = np.argsort(symbols.ravel().astype(np.int16), kind="stable")
        target = symbols.ravel()[order]
        flat, classes = states.reshape(-1, UNITS).take(order, axis=0), symbol_classes(target)
        gradient = {name: np.zeros(shape, np.float32) for name, shape in SHAPES.items()}
        loss, toward = 0.0, np.empty_like(flat)
        for start in range(0, len(order), BLOCK):
            block = slice(start, start + BLOCK)
            logits = flat[block] @ self.values["classes"]
            logits += class_bias
            missed, error = _softmax_error(logits, classes[block], safe)
            loss += missed
            gradient["classes"] += flat[block].T @ error
            gradient["class_bias"] += np.ones(len(error), np.float32) @ error
            np.matmul(error, self.values["classes"].T, out=toward[block])
        bounds = np.searchsorted(target, np.arange(FREQUENT_CLASSES + 1) * CLASS_WORDS)
        for k in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[k], bounds[k + 1])
            logits = flat[own] @ self.values["words"][k]
            logits += word_bias[k]
            missed, error = _softmax_error(logits, target[own] % CLASS_WORDS, safe)
            loss += missed
            gradient["words"][k] = flat[own].T @ error
            gradient["word_bias"][k] = np.ones(len(error), np.float32) @ error
            toward[own] += error @ self.values["words"][k].T
        sorted_toward, toward = toward, np.empty_like(toward)
        toward[order] = sorted_toward
        toward = toward.reshape(time, width, UNITS)

        back = np.zeros((UNITS, width), np.float32)
        given = np.empty((time, width, 3 * UNITS), np.float32)
        to_given = np.empty((3 * UNITS, width), np.float32)
        for t in range(time - 1, -1, -1):
            before, keep, reset, new, held = kept[t]
            kept_back = back * keep
            to_new = (back - kept_back) * (1 - new * new)
            to_given[:UNITS] = kept_back * (before - new) * (1 - keep)
            to_given[UNITS : 2 * UNITS] = to_new * held * reset * (1 - reset)
            to_given[2 * UNITS :] = to_new
            given[t] = to_given.T
            to_given[2 * UNITS :] *= reset
            gradient["recur"] += before @ to_given.T
            back = self.values["recur"] @ to_given
            back += kept_back
            back += toward[t].T
            back[:, fresh[t]] = 0
        first = np.flatnonzero(np.diff(target, prepend=-1))
        gradient["inputs"][target[first]] = np.add.reduceat(given.reshape(-1, 3 * UNITS).take(order, axis=0), first, axis=0)
        return loss, gradient, state


def symbol_classes(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < WORDS, symbols // CLASS_WORDS, symbols - WORDS + FREQUENT_CLASSES)


def train(model: Model, texts: list[np.ndarray], rate: float = 0.04) -> Model:
    """One pass over the symbols of ``texts`` with Adam, in parallel streams.

    There are as many streams as leave :data:`UPDATES` updates, within bounds.
    The last stream is filled up with words from the beginning.
    """
    symbols = np.concatenate(texts)
    fresh = np.zeros(len(symbols), bool)
    fresh[np.cumsum([0, *map(len, texts[:-1])])] = True
    width = min(max(len(symbols) // (WINDOW * UPDATES), FEWEST_STREAMS), MOST_STREAMS, -(-len(symbols) // WINDOW))
    length = -(-len(symbols) // width)
    symbols = np.resize(symbols, (width, length)).T
    fresh = np.resize(fresh, (width, length)).T
    fresh[0] = True
    values = {name: value.copy() for name, value in model.values.items()}
    model = Model(values)
    mean = {name: np.zeros_like(value) for name, value in values.items()}
    square = {name: np.zeros_like(value) for name, value in values.items()}
    state = np.zeros((width, UNITS), np.float32)
    for number, start in enumerate(range(0, length, WINDOW), 1):
        part = slice(start, start + WINDOW)
        _, gradient, state = model.gradients(state, symbols[part], fresh[part])
        scale = 1 / symbols[part].size
        now = rate * (1 - start / length) * np.sqrt(1 - 0.99**number) / (1 - 0.9**number)
        for name, g in gradient.items():
            g *= scale
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            values[name] -= now * mean[name] / (np.sqrt(square[name]) + 1e-6)
    return model


def text_log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-likelihood of the symbols of each whole text.

    All texts advance together, longest first, in windows between which their
    states are carried; a text leaves when it ends.
    """
    order = sorted(range(len(texts)), key=lambda n: -len(texts[n]))
    lengths = np.array([len(texts[n]) for n in order])
    total = np.zeros(len(texts))
    state = np.zeros((len(texts), UNITS), np.float32)
    for start in range(0, int(lengths.max(initial=0)), WINDOW):
        active = int(np.searchsorted(-lengths, -start, side="left"))
        size = min(WINDOW, int(lengths[0]) - start)
        symbols = np.zeros((size, active), np.int32)
        for column in range(active):
            part = texts[order[column]][start : start + size]
            symbols[: len(part), column] = part
        states, state = np.empty((size, active, UNITS), np.float32), state[:active]
        for t in range(size):
            states[t] = state
            state, _ = model.step(state, symbols[t])
        real = np.arange(start, start + size)[:, None] < lengths[:active]
        logs = np.zeros((size, active))
        logs[real] = model.log_probabilities(states[real], symbols[real])
        total[np.array(order[:active], dtype=np.int64)] += logs.sum(axis=0)
    return total
