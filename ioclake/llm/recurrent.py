"""A gated recurrent network over word slots, with a softmax factored by class, in numpy.

A slot is a class of words and a place in it. Every class has places for its
most frequent words and a last one that stands for all its others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 16
CLASSES = 64
PLACES = 32
WINDOW = 32
#: The last column of the output weights is their bias.
SHAPES = {
    "enter": (CLASSES * PLACES, 3 * WIDTH), "stay": (WIDTH, 3 * WIDTH),
    "to_class": (CLASSES, WIDTH + 1), "to_place": (CLASSES, PLACES, WIDTH + 1),
}
#: Outputs computed at once, few enough for a core's cache.
TOGETHER = 1024


def _softmax(x: np.ndarray, taken: np.ndarray | int, learn: bool) -> np.ndarray:
    """Column by column, the log probability of the taken row; with ``learn``, x becomes its gradient."""
    x -= x.max(0)
    columns = np.arange(x.shape[1])
    chosen = x[taken, columns]
    np.exp(x, out=x)
    total = x.sum(0)
    if learn:
        x *= -1 / total
        x[taken, columns] += 1
    return chosen - np.log(total)


def _joined(documents: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray]:
    """All documents in one array, ``start`` before each; then each one's length and the place of that start."""
    text = np.concatenate([np.zeros(0, np.int64), *(x for d in documents for x in ([start], d))]).astype(np.int64)
    lengths = np.array([len(d) for d in documents], np.int64)
    return text, np.stack([lengths, np.cumsum(lengths + 1) - lengths - 1], 1)


class RecurrentModel:
    """Parameters and their use; ``slot_counts`` sets the biases, so an unfitted model knows the frequencies."""

    def __init__(self, slot_counts: np.ndarray | None = None, flat: np.ndarray | None = None):
        random = np.random.default_rng(7)
        self.weights = {k: random.normal(0, 0.1, s).astype(np.float32) for k, s in SHAPES.items()}
        if slot_counts is not None:
            counts = slot_counts.reshape(CLASSES, PLACES) + 0.01
            self.weights["to_class"][:, -1] = np.log(counts.sum(1) / counts.sum())
            self.weights["to_place"][:, :, -1] = np.log(counts / counts.sum(1, keepdims=True))
        if flat is not None:
            parts = np.split(flat.astype(np.float32), np.cumsum([np.prod(s) for s in SHAPES.values()])[:-1])
            self.weights = {k: part.reshape(s) for (k, s), part in zip(SHAPES.items(), parts)}

    def flat(self) -> np.ndarray:
        return np.concatenate([self.weights[k].ravel() for k in SHAPES])

    def _step(self, slots: np.ndarray, state: np.ndarray) -> tuple:
        entered, kept = self.weights["enter"][slots], state @ self.weights["stay"]
        gates = 1 / (1 + np.exp(-(entered[:, : 2 * WIDTH] + kept[:, : 2 * WIDTH])))
        keep, reset = gates[:, :WIDTH], gates[:, WIDTH:]
        fresh = np.tanh(entered[:, 2 * WIDTH :] + reset * kept[:, 2 * WIDTH :])
        return fresh + keep * (state - fresh), (keep, reset, fresh, kept[:, 2 * WIDTH :])

    def _outputs(self, states: np.ndarray, slots: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None, dict]:
        """Natural log probability of each slot after its state; with ``learn``, also the gradients."""
        order = np.argsort(slots.astype(np.int16), kind="stable")
        kinds, places = np.divmod(slots[order], PLACES)
        seen = np.ones((WIDTH + 1, len(slots)), states.dtype)
        seen[:-1] = states[order].T
        sorted_chance, back = np.empty(len(slots), seen.dtype), np.empty((WIDTH, len(slots)), seen.dtype)
        gradient = {k: np.zeros(SHAPES[k], np.float32) for k in ("to_class", "to_place")}
        to_class = self.weights["to_class"]
        ends = np.searchsorted(kinds, np.arange(CLASSES + 1)).tolist()
        for kind, to_place in enumerate(self.weights["to_place"]):
            for first in range(ends[kind], ends[kind + 1], TOGETHER):
                some = slice(first, min(first + TOGETHER, ends[kind + 1]))
                state = seen[:, some]
                of_class, of_place = to_class @ state, to_place @ state
                sorted_chance[some] = _softmax(of_class, kind, learn) + _softmax(of_place, places[some], learn)
                if learn:
                    back[:, some] = to_class[:, :-1].T @ of_class + to_place[:, :-1].T @ of_place
                    gradient["to_class"] += of_class @ state.T
                    gradient["to_place"][kind] += of_place @ state.T
        chance = np.empty_like(sorted_chance)
        chance[order] = sorted_chance
        if not learn:
            return chance, None, {}
        to_states = np.empty_like(states)
        to_states[order] = back.T
        return chance, to_states, gradient

    def score(self, documents: list[np.ndarray], start: int, together: int = 1024) -> np.ndarray:
        """Natural log probability of each whole document, a sequence of slots.

        Documents run side by side, longest first, in windows; each one's state
        carries over from window to window. ``start`` is the slot before the first.
        """
        total = np.zeros(len(documents))
        text, sizes = _joined(documents, start)
        order = np.argsort(-sizes[:, 0], kind="stable")
        for first in range(0, len(order), together):
            some = order[first : first + together]
            lengths, offsets = sizes[some].T
            state = np.zeros((len(some), WIDTH), np.float32)
            for begin in range(0, int(lengths[0]), WINDOW):
                states, places, owners = [], [], []
                for t in range(begin, min(begin + WINDOW, int(lengths[0]))):
                    n = int((lengths > t).sum())
                    state, _ = self._step(text[offsets[:n] + t], state[:n])
                    states.append(state)
                    places.append(offsets[:n] + t + 1)
                    owners.append(some[:n])
                chance, _, _ = self._outputs(np.concatenate(states), text[np.concatenate(places)], False)
                total += np.bincount(np.concatenate(owners), chance, len(total))
        return total

    def learn(self, documents: list[np.ndarray], start: int, rate: float, together: int = 512, length: int = 256) -> int:
        """One pass of truncated backpropagation over whole documents; returns the tokens seen.

        Documents are cut into stretches of ``length`` slots that run side by side;
        gradients reach back to the start of a window, states to that of a stretch.
        """
        text, sizes = _joined(documents, start)
        stretches = [(min(length, n - i), at + i) for n, at in sizes.tolist() for i in range(0, n, length)]
        stretches = np.array(sorted(stretches, reverse=True), np.int64).reshape(-1, 2)
        groups = [stretches[i : i + together] for i in range(0, len(stretches), together)]
        m, v = ({k: np.zeros(s, np.float32) for k, s in SHAPES.items()} for _ in range(2))
        step = 0
        for g in np.random.default_rng(11).permutation(len(groups)):
            state = np.zeros((len(groups[g]), WIDTH), np.float32)
            for gradient, state in self._windows(text, groups[g], state):
                step += 1
                for k, x in gradient.items():
                    m[k] += 0.1 * (x - m[k])
                    v[k] += 0.01 * (x * x - v[k])
                    self.weights[k] += rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-6)
        return int(stretches[:, 0].sum())

    def _windows(self, text: np.ndarray, group: np.ndarray, state: np.ndarray) -> Iterator[tuple[dict, np.ndarray]]:
        """Gradients of the mean log probability, window by window, over stretches sorted by length."""
        for begin in range(0, int(group[0, 0]), WINDOW):
            states, inside, before, slots = [state], [], [], []
            for t in range(begin, min(begin + WINDOW, int(group[0, 0]))):
                n = int((group[:, 0] > t).sum())
                before.append(text[group[:n, 1] + t])
                slots.append(text[group[:n, 1] + t + 1])
                new, parts = self._step(before[-1], states[-1][:n])
                states.append(new)
                inside.append(parts)
            _, back, gradient = self._outputs(np.concatenate(states[1:]), np.concatenate(slots), True)
            ends = np.cumsum([len(s) for s in slots])
            later, to_kept, entering = np.zeros((0, WIDTH), np.float32), [], []
            for t in range(len(slots) - 1, -1, -1):
                d = back[ends[t] - len(slots[t]) : ends[t]]
                d[: len(later)] += later
                (keep, reset, fresh, kept), old = inside[t], states[t][: len(slots[t])]
                moved = d * keep
                d_fresh = (d - moved) * (1 - fresh * fresh)
                d_reset = d_fresh * reset
                into = np.concatenate([(moved - moved * keep) * (old - fresh), d_reset * kept * (1 - reset), d_fresh], 1)
                entering.append(into)
                d_kept = into.copy()
                d_kept[:, 2 * WIDTH :] = d_reset
                to_kept.append(d_kept)
                later = moved + d_kept @ self.weights["stay"].T
            olds = np.concatenate([states[t][: len(slots[t])] for t in range(len(slots) - 1, -1, -1)])
            gradient["stay"] = olds.T @ np.concatenate(to_kept)
            entered = np.concatenate(before[::-1])
            order = np.argsort(entered.astype(np.int16), kind="stable")
            kinds, firsts = np.unique(entered[order], return_index=True)
            gradient["enter"] = np.zeros(SHAPES["enter"], np.float32)
            gradient["enter"][kinds] = np.add.reduceat(np.concatenate(entering)[order], firsts)
            yield {k: x / ends[-1] for k, x in gradient.items()}, states[-1]
            state = states[-1]
