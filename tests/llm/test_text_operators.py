"""Quality, line labels, notices, secrets, tokens and packing against plain restatements."""

from __future__ import annotations

import math
import re
import time
from collections import Counter
from itertools import product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ioclake.llm import boilerplate, notices, packing, piece_model, quality, secrets
from ioclake.llm.byte_tokens import SPLIT


def test_quality_model_learns_an_interaction():
    rows = np.random.default_rng(1).random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = quality.AdditiveModel.fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


def test_every_text_gets_a_quality_score(spark, documents, no_documents):
    labels = spark.createDataFrame([(4, 1), (4, 0), (8, 1), (None, 1), (2, None), (7, 0)], "doc_id long, quality int")
    model = quality.fit_quality_model(documents, labels, held_out=None)
    scores = [r[0] for r in documents.select(quality.quality_score(F.col("text"), model)).collect()]
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)
    unfitted = quality.fit_quality_model(no_documents, labels)
    assert documents.select(quality.quality_score(F.col("text"), unfitted)).first()[0] == 0.5


def test_best_labels_match_all_sequences():
    random = np.random.default_rng(3)
    for _ in range(30):
        lead, follow, first = random.normal(size=8), random.normal(size=(2, 2)), random.normal(size=2)
        traits = random.integers(0, 8, 6).tolist()

        def total(labels):
            return first[labels[0]] + sum(lead[t] for t, y in zip(traits, labels) if y) + sum(follow[a, b] for a, b in zip(labels, labels[1:]))

        found = boilerplate.best_labels(traits, lead.tolist(), follow.tolist(), first.tolist())
        assert math.isclose(total(found), max(map(total, product((0, 1), repeat=6))))


def test_line_field_tells_junk_from_content(documents, no_documents):
    prose, junk = "Some words that make up a line of text.\n" * 2 + "And one more.", "BUY!! NOW!! ### $$$ %%%\n" * 5
    traits = [boilerplate.line_traits(t)[0] for t in (prose, junk)] * 20
    model = boilerplate.LineField.fit(traits, [1, 0] * 20)
    lead = model.lead().tolist()
    labels = [boilerplate.best_labels(t, lead, model.follow.tolist(), model.first.tolist()) for t in traits[:2]]
    assert (set(labels[0]), set(labels[1])) == ({1}, {0})
    verdicts = documents.select(boilerplate.line_verdict(F.col("text"), model).alias("v")).select("v.*").collect()
    assert [v["n_words"] for v in verdicts] == [0, 0, 0, 1, 6, 6, 4, 1, 40_000, 6]
    assert not any(v["kept"] for v in verdicts[:8])
    assert no_documents.select(boilerplate.line_verdict(F.col("text"), model)).count() == 0


def test_repeated_words_match_a_plain_count():
    words = [b"a", b"b", b"c", b"a", b"b", b"c", b"a", b"d", b"d", b"d", b"d"]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)}
    assert boilerplate.repeated_words(words) == len(covered)


@pytest.mark.parametrize("text, labels", [
    ("Released under the MIT-License.", {"mit": 0}), ("released under the mit lisense", {"mit": 1}),
    ("GNU General Publik Licence", {"gpl": 2}), ("mit license mit license", {"mit": 0}), ("a limit licensed", {}), (None, {}), ("", {}),
    ("a bad license", {}), ("grants it license to operate", {}), ("a hit license plate", {}), ("the bsd licence", {"bsd": 1}),
])
def test_notices_with_errors(text, labels):
    _, found = notices.find_notices(text, [notices.Notice.of(*n) for n in notices.NOTICES])
    assert {n["label"]: n["errors"] for n in found} == labels


def test_near_notices_never_overlap_in_long_texts():
    notice = notices.Notice.of("la la la la la", "song")
    spans = sorted(notice.find(b" " + b"la la la la la lo and " * 1500))
    assert len(spans) == 1500 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_notice_positions_are_words(documents):
    _, found = notices.find_notices("é, the MIT license; an Apache License", [notices.Notice.of(*n) for n in notices.NOTICES])
    assert [(n["first_word"], n["words"]) for n in found] == [(2, 2), (5, 2)]
    assert documents.select(notices.notice_scan(F.col("text")).alias("s")).where(F.size("s.notices") > 0).count() == 0


def test_highest_entropy_matches_every_window(spark):
    values = ["0123456789abcdef0123456789abcdef", "aaaaaaaaaaaaaaaaaaaaaaab", "a8Fk2Lq9Zx7Wv3Bn5Tc1Yd6", "short"]

    def entropy(part):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(part).values())

    df = spark.createDataFrame([(v,) for v in values], "v string").select(secrets.highest_entropy(F.col("v"), 20))
    for value, (found,) in zip(values, df.collect()):
        expected = max((entropy(value[i : i + 20]) for i in range(len(value) - 19)), default=None)
        assert found == expected if expected is None else math.isclose(found, expected, abs_tol=1e-9)


def test_secrets_are_found_and_masked(spark, documents, no_documents):
    """The credentials are made up for the test."""
    text = 'é password: hunter22x, id 4f9d8c7b6a5e4f3d2c1b0a998877, q7Zk2LxW9vB4nT8cY1dR5 123e4567-e89b-42d3-a456-426614174000 token=abc'
    df = spark.createDataFrame([(1, text, "kept", 0, 3)], documents.schema)
    row = secrets.with_secrets(df.select("text")).first()
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in row["secrets"]] == [
        ("assign", "password: hunter22x"), ("hex", "4f9d8c7b6a5e4f3d2c1b0a998877"), ("random_text", "q7Zk2LxW9vB4nT8cY1dR5"),
    ]
    masked = secrets.mask_secrets(df, length_col="n_chars").first()
    assert masked["text"] == "é [SECRET], id [SECRET], [SECRET] 123e4567-e89b-42d3-a456-426614174000 token=abc"
    assert (masked["n_chars"], masked["row"], masked["secrets"]) == (len(masked["text"]), "kept", 0)
    assert sorted(map(str, secrets.mask_secrets(documents).collect())) == sorted(map(str, documents.collect()))
    assert secrets.mask_secrets(no_documents).count() == 0


@pytest.mark.parametrize("text, clean", [
    ("see example/v1/q7Zk2LxW9vB4nT8cY1dR5 here", "see example[SECRET] here"),
    ("123e4567-e89b-42d3-a456-426614174000/q7Zk2LxW9vB4nT8cY1dR5", "123e4567-e89b-42d3-a456-426614174000[SECRET]"),
    ("é 4f9d8c7b6a5e4f3d2c1b0a9988776655-1a2b3c4d-9f8e7d6c.", "é [SECRET][SECRET]."),
    ("org/repo/commit/4f9d8c7b6a5e4f3d2c1b0a9988776655", "org/repo/commit/[SECRET]"),
    ("q7Zk2LxW9vB4nT8cY1dR5_token=hunter22x", "[SECRET][SECRET]"),
    ("releases/2024/4f9d8c7b6a5e4f3d2c1b0a9988776655", "releases/2024/[SECRET]"),
    ("https://example.org/v2/docs/4f9d8c7b6a5e4f3d2c1b0a9988776655/page7 é", "https://example.org/v2/docs/[SECRET]/page7 é"),
    ("wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", None),
])
def test_only_the_allowed_or_known_part_of_a_string_is_left_out(spark, text, clean):
    """The credentials are made up for the test."""
    df = secrets.mask_secrets(spark.createDataFrame([(text,)], "text string"))
    assert df.first()["text"] == (clean or text)


def test_many_secrets_take_time_in_proportion(spark):
    """The credentials are made up for the test."""

    def seconds(n: int) -> float:
        text = "".join(f"é id {i:032x} and token=q{i}w\n" for i in range(10**30, 10**30 + n))
        df = spark.createDataFrame([(text,)], "text string")
        start = time.perf_counter()
        clean = secrets.mask_secrets(df).first()["text"]
        assert clean == "é id [SECRET] and [SECRET]\n" * n
        return time.perf_counter() - start

    seconds(100)
    assert seconds(8_000) < 8 * max(seconds(2_000), 0.5)


def test_piece_model_gives_the_ranks_own_ids_and_decodes(documents, texts, ranks):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = documents.select("text", piece_model.encoded(F.col("text"), ranks).alias("ids"))
    for row in ids.select("*", piece_model.decoded(F.col("ids"), ranks).alias("bytes")).collect():
        assert row["ids"] == plain.encode_ordinary(row["text"] or "")
        assert bytes(row["bytes"]).decode() == (row["text"] or "")


def test_packing_covers_every_token_once_without_padding():
    random = np.random.default_rng(5)
    for lengths in ([], [1], [2048], [5000, 1, 1], random.integers(1, 3000, 400).tolist()):
        windows = packing.pack(lengths)
        sizes = [sum(n for _, _, n in w) for w in windows]
        assert all(s <= 2048 and s & (s - 1) == 0 for s in sizes)
        pieces = sorted(p for w in windows for p in w)
        assert [(i, k) for i, start, n in pieces for k in range(start, start + n)] == [(i, k) for i, n in enumerate(lengths) for k in range(n)]


def test_packed_documents_keep_their_tokens(documents, no_documents, texts, ranks):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = packing.pack_documents(documents.where("text is null or doc_id = 8"), ranks).collect()
    for doc_id, text in ((0, ""), (8, texts[8])):
        parts = sorted((r["start"], bytes(r["tokens"])) for r in rows if r["doc_id"] == doc_id)
        assert np.frombuffer(b"".join(p for _, p in parts), "<u4").tolist() == [*plain.encode_ordinary(text), 1]
    assert packing.pack_documents(no_documents, ranks).count() == 0
    assert re.fullmatch("bigint", dict(packing.pack_documents(documents, ranks).dtypes)["doc_id"])
