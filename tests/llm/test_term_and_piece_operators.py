"""Rearranged middles, source divergence and piece counts against plain restatements, on odd documents."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ioclake.llm import divergence, infilling, piece_counts

#: Made-up texts with marks, also across the ends of chunks, and characters of several bytes.
MARKED = ["<P>", "a <S", "<S>x", "é" * 3_000, "ab<M" * 500, "x" * 40_000 + "<M>", "<" + "P>", *(f"w{i} " * 70 for i in range(100))]


def rearranged(key, text: str | None) -> tuple:
    text = text or ""
    digits = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return key, len(text), "plain", None, None, text, text
    if h[3] % 100 < 20:
        return key, len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return key, len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_middles_move_and_come_back(spark, documents, no_documents):
    docs = documents.select("doc_id", "text", "row").unionByName(
        spark.createDataFrame([(100 + i, t, "") for i, t in enumerate(MARKED)], "doc_id long, text string, row string")
    )
    moved = infilling.fill_in_middle(docs)
    found = moved.select("*", infilling.restored(F.col("output"), F.col("form")).alias("text")).collect()
    expected = [rearranged(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert {e[2] for e in expected} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(no_documents).count() == 0


def test_chunks_follow_the_content():
    words = "".join(f"{i * i} " for i in range(20_000)).encode()
    chunks = lambda data: [data[a:b] for a, b in pairwise([0, *infilling.chunk_ends(data)])]
    whole, moved = chunks(words), chunks(b"something else first " + words)
    assert b"".join(whole) == words and len(whole) > 50
    assert whole[1:] == moved[-len(whole) + 1 :]


def test_marks_are_found_wherever_chunks_end(monkeypatch):
    monkeypatch.setattr(infilling, "SPAN", 20)
    for at in range(64):
        data = b"x" * at + b"<M>" + b"y" * (64 - at)
        assert infilling.ChunkedTexts().cut(data, 3, 50)[:2] == (67, True)


def divergences(rows: list[tuple], least_docs: int, top: int) -> list[tuple]:
    """``rows`` holds texts, languages and sources."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders, uses = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in (["" if v is None else v for v in row] for row in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower))
        holders[lang].update(set(terms))
        uses[lang][source].update(terms)
    found = []
    for lang, sources in uses.items():
        kept = [t for t, n in holders[lang].items() if n >= least_docs]

        def shares(counts: Counter) -> dict:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, each = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for source, p in each.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in each.items() if other != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_counts, trees", [(200_000, 64), (10, 2)])
def test_divergence_matches_plain_counts(spark, monkeypatch, block_counts, trees):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block_counts)
    monkeypatch.setattr(divergence, "TREES_PER_TASK", trees)
    words = [f"Wort{chr(97 + i % 26)}" for i in range(60)] + ["É", "l'été", "x1y", "ÉCLAIR", "a\x00b", "zebra"]
    rows = [(" ".join(words[(i * k) % len(words)] for k in range(i % 23)), ("en", "de", None)[i % 3], ("a", "b", "é", None, "")[i % 5]) for i in range(200)]
    rows += [(None, "en", "no text"), ("only one", "fr", "a"), ("only two", "fr", "b"), ("", "it", "a"), rows[7], rows[7]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    assert sorted(map(tuple, divergence.source_divergence(docs, least_docs=5, top=7).collect())) == divergences(rows, 5, 7)


def test_divergence_of_nothing(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


@pytest.fixture(scope="module")
def pieces() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.mark.parametrize("most_common", [300_000, 20, 0])
def test_piece_counts_match_the_library(spark, documents, no_documents, pieces, monkeypatch, most_common):
    monkeypatch.setattr(piece_counts, "MOST_COMMON", most_common)
    tricky = ["a  b\n\n c\t", "<s> x </s><unk>", "▁a▁ b", " lead", "trail ", "   ", "\n", "é　ü\x00z", "a\rb;\r\n", "a" * 3_000 + " " + "b" * 100, "<0x41> \t\t x"]
    docs = documents.select("doc_id", "text", "row").unionByName(
        spark.createDataFrame([(100 + i, t, "") for i, t in enumerate(tricky)], "doc_id long, text string, row string")
    )
    whole = SentencePieceProcessor(model_proto=pieces)
    expected = [(r["doc_id"], len((r["text"] or "").encode()), len(whole.encode(r["text"] or ""))) for r in docs.collect()]
    assert sorted(map(tuple, piece_counts.piece_counts(docs, pieces).collect()), key=repr) == sorted(expected, key=repr)
    assert piece_counts.piece_counts(no_documents, pieces).count() == 0
