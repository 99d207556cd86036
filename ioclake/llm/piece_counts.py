"""How many pieces a BPE piece model makes of each document, without its ids.

No piece of such a model goes on after a space, or from letters to other
characters, so a text falls apart into pre-tokens that never merge. Each
distinct pre-token is counted by the model once; documents only join their
pre-tokens' frequencies to those counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as schema

from ioclake.llm.tables import written

#: Letters or other characters with the spaces before them, or spaces, or a line break or tab. Models write a space as ▁.
PRE_TOKEN = r"[ ▁]*(?:[^\W\d_¹²³¼½¾]+|(?:[^\w ▁\n\t]|[\d_¹²³¼½¾])+)|[ ▁]+|[\n\t]"
#: The most frequent pre-tokens, so many at most, are sent to every task.
MOST_COMMON = 300_000
#: Longer pre-tokens are known by their digest, which keeps every joined key small.
LONGEST_KEY = 64


def bare_model(model: bytes) -> bytes:
    """The model without the space that it puts before a text, to count pre-tokens one by one.

    Raises ``ValueError`` for a model whose texts don't fall apart into them.
    """
    parsed = schema.ModelProto.FromString(model)
    rules = parsed.normalizer_spec
    if parsed.trainer_spec.model_type != schema.TrainerSpec.BPE or not parsed.trainer_spec.byte_fallback:
        raise ValueError("the model must be BPE with byte fallback")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError("the model must keep texts as they are, but for a space in front")
    normal = schema.ModelProto.SentencePiece.NORMAL
    if not all(re.fullmatch(PRE_TOKEN, p.piece) for p in parsed.pieces if p.type == normal):
        raise ValueError("the model has pieces that reach over two pre-tokens")
    rules.add_dummy_prefix = False
    return parsed.SerializeToString()


def pre_tokens(text: str | None) -> list[str]:
    return re.findall(PRE_TOKEN, " " + text) if text else []


def key(word: str) -> str:
    return word if len(word) <= LONGEST_KEY else sha256(word.encode()).hexdigest()


def _count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = Counter(chain.from_iterable(pre_tokens(t.as_py()) for t in batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])


def distinct_counts(docs: DataFrame, text_col: str, model: bytes) -> DataFrame:
    """``key, n, pieces`` of every distinct pre-token: how often it occurs, and its number of pieces."""

    @F.arrow_udf("struct<key:string,pieces:bigint>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            words = batch.to_pylist()
            pieces = map(len, processor.encode(words, num_threads=1))
            yield pa.StructArray.from_arrays([pa.array(map(key, words), pa.string()), pa.array(pieces, pa.int64())], names=["key", "pieces"])

    totals = docs.select(text_col).mapInArrow(_count_pre_tokens, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return written(totals.select("n", counted("word").alias("counted")).select("counted.key", "n", "counted.pieces"), "piece-counts")


def most_common(counts: DataFrame) -> dict[str, int]:
    """The pieces of the most frequent pre-tokens, ``MOST_COMMON`` at most: those above some frequency."""
    level = F.floor(8 * F.log2("n"))
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    levels = [row["level"] for row, total in zip(sizes, accumulate(r["count"] for r in sizes)) if total <= MOST_COMMON]
    return dict(counts.where(level >= levels[-1]).select("key", "pieces").toPandas().itertuples(index=False, name=None)) if levels else {}


def piece_counts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens`` for every row, as the model counts its whole text.

    A null or empty text has none of either. Repeated rows and null ids stay as
    they are, other columns are not read, an empty table gives no rows. Texts of
    any length are read whole. Common pre-tokens are looked up where a document
    is read; the others, of which none is frequent, are joined by shuffling them.
    """
    counts = distinct_counts(docs, text_col, bare_model(model))
    common = most_common(counts)

    @F.arrow_udf("struct<n_common:bigint,rare:array<struct<key:string,n:bigint>>>")
    def looked_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums, rare, ends = [], [], [0]
            for text in texts:
                total = 0
                for word, n in Counter(pre_tokens(text.as_py())).items():
                    pieces = common.get(word) or common.get(word := key(word))
                    if pieces:
                        total += n * pieces
                    else:
                        rare.append((word, n))
                sums.append(total)
                ends.append(len(rare))
            keys, times = zip(*rare) if rare else ((), ())
            rows = pa.StructArray.from_arrays([pa.array(keys, pa.string()), pa.array(times, pa.int64())], names=["key", "n"])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)
            yield pa.StructArray.from_arrays([pa.array(sums, pa.int64()), lists], names=["n_common", "rare"])

    text = F.col(text_col)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    found = docs.select(F.col(id_col).alias("id"), size.alias("n_bytes"), looked_up(text).alias("found"), F.monotonically_increasing_id().alias("at"))
    found = written(found.select("id", "n_bytes", "at", "found.*"), "document-pieces")
    rare = found.select("at", F.inline("rare")).join(counts.select("key", "pieces"), "key")
    others = rare.groupBy("at").agg(F.sum(F.col("n") * F.col("pieces")).alias("n_rare"))
    total = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    return found.select("id", "n_bytes", "at", "n_common").join(others, "at", "left").select(F.col("id").alias(id_col), "n_bytes", total.alias("n_tokens"))
