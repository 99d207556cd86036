"""Content or boilerplate, line by line, by a linear-chain conditional random field.

Every line with a word gets a set of yes/no traits. The field weighs the traits
and how labels follow each other; the best label sequence (Viterbi) tells which
share of a document's words is content, and that share decides on the document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake.llm import labelled

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\v\f"
TRAITS = (
    "always", "short", "long", "some_symbols", "many_symbols", "digits", "capitals", "shouts",
    "seen_before", "few_distinct_words", "word_after_itself", "ends_a_sentence",
)


def _count(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def line_traits(text: str | None) -> tuple[list[int], list[int], int]:
    """Per line with a word: its traits as bits and its words; then the lines equal to an earlier one."""
    traits, sizes, seen, repeated = [], [], set(), 0
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size, symbols, old = len(words), len(line), _count(line, SYMBOLS), line in seen
        seen.add(line)
        repeated += old
        tests = (
            True, n <= 3, n >= 60, symbols > 0, symbols > size / 20, _count(line, b"0123456789") > size / 5,
            _count(line, bytes(range(65, 91))) > size / 3, _count(line, b"!") > size / 50, old,
            2 * len(set(words)) < n, 4 * sum(a == b for a, b in zip(words, words[1:])) > n, line.rstrip().endswith(b"."),
        )
        traits.append(sum(1 << i for i, yes in enumerate(tests) if yes))
        sizes.append(n)
    return traits, sizes, repeated


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


@dataclass
class LineField:
    """Two labels, 0 boilerplate and 1 content: weights of traits, of label pairs and of the first label."""

    weights: np.ndarray
    follow: np.ndarray
    first: np.ndarray

    @classmethod
    def fit(cls, documents: list[list[int]], labels: list[int], steps: int = 120, rate: float = 0.2,
            penalty: float = 1e-3) -> LineField:
        """Learn from documents given as line traits, each line taking its document's label.

        Maximises the penalised conditional likelihood by Adam, with the gradient
        from forward and backward sums over all documents at once. Without
        documents every line is content.
        """
        found = [(t, y) for t, y in zip(documents, labels) if len(t)]
        if not found:
            return cls(np.zeros((2, len(TRAITS))), np.zeros((2, 2)), np.array([0.0, 1.0]))
        longest = max(len(t) for t, _ in found)
        bits = np.zeros((len(found), longest), np.int64)
        for row, (t, _) in zip(bits, found):
            row[: len(t)] = t
        kinds, kind = np.unique(bits, return_inverse=True)
        kind = kind.reshape(bits.shape).T
        x = ((kinds[:, None] >> np.arange(len(TRAITS))) & 1).astype(float)
        there = bits.T > 0
        truth = np.array([y for _, y in found])
        n_lines = there.sum()
        of_kind = lambda chance: np.stack([np.bincount(kind.ravel(), c.ravel(), len(kinds)) for c in chance])
        wanted = of_kind([there * (truth == s) for s in (0, 1)]) @ x
        pairs = there[1:].sum(0)
        wanted_follow = np.diag([pairs[truth == s].sum() for s in (0, 1)]).astype(float)
        wanted_first = np.bincount(truth, minlength=2).astype(float)

        sizes = (2 * len(TRAITS), 4, 2)
        theta, m, v = (np.zeros(sum(sizes)) for _ in range(3))
        for step in range(1, steps + 1):
            w, f, s = (part.reshape(shape) for part, shape in zip(np.split(theta, np.cumsum(sizes)[:2]), ((2, -1), (2, 2), (2,))))
            emit = np.exp(x @ w.T)[kind]
            follow = np.exp(f)
            forward = np.empty((longest, len(found), 2))
            backward = np.ones((longest, len(found), 2))
            forward[0] = np.exp(s) * emit[0]
            forward[0] /= forward[0].sum(1, keepdims=True)
            for t in range(1, longest):
                now = (forward[t - 1] @ follow) * emit[t]
                forward[t] = np.where(there[t, :, None], now / now.sum(1, keepdims=True), forward[t - 1])
            for t in range(longest - 2, -1, -1):
                now = (backward[t + 1] * emit[t + 1]) @ follow.T
                backward[t] = np.where(there[t + 1, :, None], now / now.sum(1, keepdims=True), 1.0)
            chance = forward * backward
            chance /= chance.sum(2, keepdims=True)
            chance *= there[..., None]
            joint = forward[:-1, :, :, None] * follow * (emit[1:] * backward[1:])[:, :, None, :]
            joint /= joint.sum((2, 3), keepdims=True)
            joint *= there[1:, :, None, None]
            gradient = np.concatenate([
                (wanted - of_kind(chance.transpose(2, 0, 1)) @ x).ravel(),
                (wanted_follow - joint.sum((0, 1))).ravel(), wanted_first - chance[0].sum(0),
            ]) / n_lines - penalty * theta
            m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
            theta = theta + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, f, s = np.split(theta, np.cumsum(sizes)[:2])
        return cls(w.reshape(2, -1), f.reshape(2, 2), s)

    def lead(self) -> np.ndarray:
        """By trait bits, how far a line's weights favour content."""
        bits = (np.arange(1 << len(TRAITS))[:, None] >> np.arange(len(TRAITS))) & 1
        return bits @ (self.weights[1] - self.weights[0])


def best_labels(traits: list[int], lead: list[float], follow: list[list[float]], first: list[float]) -> list[int]:
    """The most likely label of every line, jointly (Viterbi); ties go to content."""
    if not traits:
        return []
    (bb, bc), (cb, cc) = follow
    junk, content, back = first[0], first[1] + lead[traits[0]], []
    for t in traits[1:]:
        from_junk = (junk + bb > content + cb, junk + bc > content + cc)
        back.append(from_junk)
        junk, content = (
            (junk + bb if from_junk[0] else content + cb),
            (junk + bc if from_junk[1] else content + cc) + lead[t],
        )
    labels = [int(content >= junk)]
    for from_junk in reversed(back):
        labels.append(0 if from_junk[labels[-1]] else 1)
    return labels[::-1]


def fit_line_field(docs: DataFrame, labels: DataFrame, sample_size: int = 3_000, most_lines: int = 40) -> LineField:
    """Learn the field from at most ``sample_size`` labelled documents of at most ``most_lines`` lines."""

    @F.arrow_udf("array<int>")
    def traits(texts: pa.Array) -> pa.Array:
        return pa.array([line_traits(t.as_py())[0] for t in texts], pa.list_(pa.int32()))

    found = (
        labelled.sample(docs, labels, sample_size).select(traits("text").alias("traits"), "label")
        .where(F.size("traits") <= most_lines).toPandas()
    )
    rows = sorted((list(map(int, t)), int(y > 0)) for t, y in zip(found["traits"], found["label"]))
    return LineField.fit([t for t, _ in rows], [y for _, y in rows])


VERDICT = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "n_lines": pa.int64(), "n_content_lines": pa.int64(),
    "content_share": pa.float64(), "base_failed": pa.bool_(), "kept": pa.bool_(),
}


def line_verdict(text: Column, model: LineField, min_words: int = 50, most_repeated: float = 0.5,
                 least_content: float = 0.5) -> Column:
    """A struct of a text's counts, its share of words in content lines, and whether to keep it.

    Words are split at ASCII white space. ``base_failed`` marks texts of fewer
    than ``min_words`` words or with more than the share ``most_repeated`` of
    words in repeated three-word windows; ``kept`` is false for those, else
    whether the content share reaches ``least_content``. A null text counts as
    empty and fails.
    """
    lead, follow, first = model.lead().tolist(), model.follow.tolist(), model.first.tolist()

    def verdict(text: str | None) -> tuple:
        data = (text or "").encode()
        words = data.split()
        traits, sizes, repeated_lines = line_traits(text)
        labels = best_labels(traits, lead, follow, first)
        content = sum(n for n, y in zip(sizes, labels) if y) / max(len(words), 1)
        again = repeated_words(words)
        failed = len(words) < min_words or again > most_repeated * len(words)
        return (
            len(words), len(text or "") - _count(data, WHITE_SPACE), _count(data, SYMBOLS), repeated_lines, again,
            len(labels), sum(labels), content, failed, not failed and content >= least_content,
        )

    kinds = {pa.int64(): "long", pa.float64(): "double", pa.bool_(): "boolean"}

    @F.arrow_udf("struct<" + ",".join(f"{name}:{kinds[kind]}" for name, kind in VERDICT.items()) + ">")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = zip(*(verdict(t.as_py()) for t in texts)) if len(texts) else [[]] * len(VERDICT)
            yield pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, VERDICT.values())], names=list(VERDICT))

    return compute(text)
