"""Byte-level BPE through a piece model that is written straight from a vocabulary's ranks.

Every byte is mapped to one character, so a token is a piece of them; pieces
score by negative rank, so the model merges in the order of the ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as schema

from ioclake.llm.byte_tokens import SPLIT, WordCache


def as_letters(data: bytes) -> str:
    """Each byte as the character of the same number; 0, which no piece may hold, as the one after them all."""
    return data.decode("latin-1").replace("\0", "\u0100")


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised BPE model whose piece ids are the vocabulary's ranks, from 0 without gaps."""
    model = schema.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=as_letters(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=schema.ModelProto.SentencePiece.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type = schema.TrainerSpec.BPE
    trainer.vocab_size, trainer.unk_id = len(model.pieces), len(ranks)
    trainer.bos_id = trainer.eos_id = trainer.pad_id = -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


def piece_encoder(ranks: dict[bytes, int], model: bytes) -> WordCache:
    """Encodes each match of the split pattern on its own: whole tokens by rank, others by the model."""
    processor, split = SentencePieceProcessor(model_proto=model), regex.compile(SPLIT)

    def encode_all(texts: list[str]) -> Iterator[list[int]]:
        # A space and letters are one match of the pattern, which saves most searches.
        parts = [[t.encode()] if t[1:].isalpha() and t[0] == " " else [p.encode() for p in split.findall(t)] for t in texts]
        others = list({p for some in parts for p in some if p not in ranks})
        merged = dict(zip(others, processor.encode([as_letters(p) for p in others], num_threads=1)))
        for some in parts:
            yield [i for p in some for i in ((ranks[p],) if p in ranks else merged[p])]

    return WordCache(encode_all)


def encoded(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of whole texts as an array; a null or empty text has none."""
    model = piece_model(ranks)

    @F.arrow_udf("array<int>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(ranks, model)
        for texts in batches:
            ids = [encoder.of_text(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return compute(text)


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for."""
    tokens = sorted(ranks, key=ranks.get)

    @F.arrow_udf("binary")
    def compute(rows: pa.Array) -> pa.Array:
        return pa.array((b"".join(map(tokens.__getitem__, r.values.to_numpy().tolist())) if r.is_valid else None for r in rows), pa.binary())

    return compute(ids)
