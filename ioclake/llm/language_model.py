"""Log probability of whole documents under a recurrent language model learnt from a corpus.

Spark counts all words. The most frequent ones go to every executor; the others'
counts are joined to the documents that need them, so the vocabulary has no bound.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ioclake.llm.recurrent import CLASSES, PLACES, RecurrentModel
from ioclake.llm.tables import written

#: The token after a document's last word; no word is empty.
END = b""
#: Classes for words whose ending has no class of its own.
OTHER_CLASSES = 4
LONGEST_COMMON_WORD = 64


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end token."""
    return [*(text or "").encode().lower().split(), END]


@dataclass
class Vocabulary:
    """The most frequent words with their counts and slots, and the slots of all other words."""

    index: dict[bytes, int]
    counts: np.ndarray
    slots: np.ndarray
    endings: dict[bytes, int]

    @classmethod
    def of(cls, words: list[bytes], counts: np.ndarray) -> Vocabulary:
        """Classes by ending, one for each of the most frequent ones; places by frequency."""
        mass: Counter = Counter()
        for word, n in zip(words, counts.tolist()):
            mass[word[-2:]] += n
        endings = {ending: k for k, (ending, _) in enumerate(mass.most_common(CLASSES - OTHER_CLASSES))}
        found = cls({w: i for i, w in enumerate(words)}, counts, np.zeros(len(words), np.int64), endings)
        filled: Counter = Counter()
        for i, word in enumerate(words):
            kind = found.class_of(word)
            found.slots[i] = kind * PLACES + min(filled[kind], PLACES - 1)
            filled[kind] += 1
        return found

    def class_of(self, word: bytes) -> int:
        kind = self.endings.get(word[-2:])
        return CLASSES - OTHER_CLASSES + 2 * (not word.isascii()) + (len(word) > 8) if kind is None else kind

    def slots_of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's slot, and its place among the frequent words or -1."""
        get = self.index.get
        known = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        slots = self.slots[known] if len(self.slots) else np.zeros(len(words), np.int64)
        for i in np.flatnonzero(known < 0):
            slots[i] = self.class_of(words[i]) * PLACES + PLACES - 1
        return slots, known


def count_words(docs: DataFrame, text_col: str, most: int = 300_000) -> DataFrame:
    """``word, n`` over all whole texts, summed in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(words_of(text.as_py()))
                if len(found) > most:
                    yield rows()
                    found.clear()
        yield rows()

    partial = docs.select(text_col).mapInArrow(count, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """What scoring needs: all word counts, the frequent words, each class's rest and the fitted network."""

    word_counts: DataFrame
    tokens: int
    distinct: int
    vocabulary: Vocabulary
    rest: np.ndarray
    flat: np.ndarray

    @property
    def start(self) -> int:
        return int(self.vocabulary.slots_of([END])[0][0])


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """At most ``most`` words, those above some count, found from how many words have which count."""
    common = counts.where(F.octet_length("word") <= LONGEST_COMMON_WORD)
    level = F.floor(F.log2("n") * 16)
    total, least = 0, None
    for row in common.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return common.where(F.lit(False) if least is None else level >= least)


def fit_language_model(docs: DataFrame, text_col: str = "text", frequent: int = 200_000, first_docs: int = 2_000) -> LanguageModel:
    """Learn from all whole texts.

    All words are counted. At most ``frequent`` words, of up to 64 bytes, reach
    the driver. The network is first fitted on about ``first_docs`` documents;
    then every task goes on from there over all of its own documents, and the
    mean of the tasks' weights, by tokens, is the result. Without documents the
    network is unfitted and every score still defined.
    """
    counts = written(count_words(docs, text_col), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = _most_frequent(counts, frequent).toPandas().sort_values(["n", "word"], ascending=[False, True])
    vocabulary = Vocabulary.of([bytes(w) for w in top["word"]], top["n"].to_numpy(np.int64))

    @F.arrow_udf("int")
    def class_of(words: pa.Array) -> pa.Array:
        return pa.array([vocabulary.class_of(w.as_py()) for w in words], pa.int32())

    mass = np.zeros(CLASSES)
    for kind, total in counts.groupBy(class_of("word").alias("kind")).agg(F.sum(F.col("n") + 0.5)).collect():
        mass[kind] = total
    own = vocabulary.slots % PLACES < PLACES - 1
    placed = np.bincount(vocabulary.slots[own], vocabulary.counts[own], CLASSES * PLACES)
    in_places = np.bincount(vocabulary.slots[own] // PLACES, vocabulary.counts[own] + 0.5, CLASSES)
    rest = np.maximum(mass - in_places, 0) + 0.5  # and one unseen word
    placed[PLACES - 1 :: PLACES] = rest

    model = LanguageModel(counts, int(tokens), int(distinct), vocabulary, rest, RecurrentModel(placed).flat())
    return _fit_network(docs.select(text_col), model, first_docs)


def _fit_network(texts: DataFrame, model: LanguageModel, first_docs: int) -> LanguageModel:
    vocabulary, start = model.vocabulary, model.start

    def slots(batch: pa.Array) -> list[np.ndarray]:
        return [vocabulary.slots_of(words_of(t.as_py()))[0] for t in batch]

    @F.arrow_udf("array<int>")
    def as_slots(batch: pa.Array) -> pa.Array:
        return pa.array(slots(batch), pa.list_(pa.int32()))

    text = F.col(texts.columns[0])
    every = max(texts.count() // first_docs, 1)
    some = texts.where(F.pmod(F.xxhash64(text), F.lit(every)) == 0).limit(2 * first_docs).select(as_slots(text).alias("slots"))
    first = sorted((np.array(s, np.int64) for s in some.where(F.size("slots") <= 20_000).toPandas()["slots"]), key=lambda s: (len(s), s.tobytes()))
    network = RecurrentModel(flat=model.flat)
    passes = min(10, max(1, 1_000_000 // max(sum(map(len, first)), 1)))  # few tokens are read more often
    for rate in (*[0.01] * passes, 0.005):
        network.learn(first, start, rate)
    flat = network.flat()

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = RecurrentModel(flat=flat), 0
        for batch in batches:
            seen += own.learn(slots(batch.column(0)), start, rate=0.001)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([own.flat()], pa.list_(pa.float32()))], names=["seen", "weights"])

    learnt = texts.mapInArrow(go_on, "seen long, weights array<float>").select("seen", F.posexplode("weights"))
    mean = learnt.groupBy("pos").agg((F.sum(F.col("seen") * F.col("col")) / F.sum("seen")).alias("weight")).toPandas()
    if len(mean):
        flat = mean.sort_values("pos")["weight"].to_numpy(np.float32)
    return replace(model, flat=flat)


SCORED = "n_tokens long, n_frequent long, count_logs double, model_logs double, other_words array<binary>"


def log_probability(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The input's other columns, with the log10 probabilities of each whole text.

    Adds ``n_tokens`` (words and the end), ``n_known`` (those seen in the corpus),
    ``base_score`` (under smoothed word frequencies) and ``score`` (under the
    network). A null text counts as empty, which has only the end.
    """
    vocabulary, start, rest, flat = model.vocabulary, model.start, np.log10(model.rest), model.flat
    kinds = SCORED.replace(" ", ":").replace(",:", ",")

    @F.arrow_udf(f"struct<{kinds}>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network, logs = RecurrentModel(flat=flat), np.log10(np.append(vocabulary.counts, 0) + 0.5)
        for texts in batches:
            rows, documents = [], []
            for text in texts:
                words = words_of(text.as_py())
                slots, known = vocabulary.slots_of(words)
                documents.append(slots)
                frequent = known >= 0
                in_rest = slots % PLACES == PLACES - 1
                within = logs[known[in_rest & frequent]].sum() - rest[slots[in_rest] // PLACES].sum()
                rows.append((len(words), int(frequent.sum()), logs[known[frequent]].sum(), within, [words[i] for i in np.flatnonzero(~frequent)]))
            size, frequent, count_logs, within, others = zip(*rows) if rows else [[]] * 5
            model_logs = network.score(documents, start) / np.log(10) + np.array(within, float)
            yield pa.StructArray.from_arrays(
                [pa.array(size, pa.int64()), pa.array(frequent, pa.int64()), pa.array(count_logs, pa.float64()), pa.array(model_logs), pa.array(others, pa.list_(pa.binary()))],
                names=[part.split()[0] for part in SCORED.split(", ")],
            )

    carried = F.struct(*(c for c in docs.columns if c != text_col)).alias("row")
    scored = written(
        docs.select(carried, F.monotonically_increasing_id().alias("at"), compute(F.col(text_col)).alias("s")).select("row", "at", "s.*"), "scored",
    )
    others = scored.select("at", F.explode("other_words").alias("word")).join(model.word_counts, "word", "left")
    n = F.coalesce("n", F.lit(0))
    sums = others.groupBy("at").agg(F.sum(F.log10(n + 0.5)).alias("other_logs"), F.count_if(n > 0).alias("other_known"))
    other_logs = F.coalesce("other_logs", F.lit(0.0))
    each = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return scored.join(sums, "at", "left").select(
        "row.*", "n_tokens", (F.col("n_frequent") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        (F.col("count_logs") + other_logs - F.col("n_tokens") * each).alias("base_score"),
        (F.col("model_logs") + other_logs).alias("score"),
    )
