"""Near duplicates, shards, top products and the language model against brute force."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ioclake.llm import language_model, products, sharding, simhash
from ioclake.llm.recurrent import SHAPES, RecurrentModel


def test_near_links_connect_what_all_pairs_connect(spark):
    """Clusters of fingerprints around a few centres crowd some cells; others stand alone."""
    random = np.random.default_rng(2)
    centres = random.integers(-2**63, 2**63 - 1, 5)
    prints = {int(c) for c in random.integers(-2**63, 2**63 - 1, 50)}
    for centre in centres.tolist():
        for _ in range(120):
            bits = centre & (2**64 - 1)
            for b in random.integers(0, 64, 3).tolist():
                bits ^= 1 << b
            prints.add(bits - 2**64 if bits >= 2**63 else bits)
    near = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = {r["node"]: r["root"] for r in simhash.connected_components(near).collect()}
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    order = sorted(prints)
    for i, a in enumerate(order):
        for b in order[i + 1 :]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    assert {p: found.get(p, p) for p in prints} == {p: top(p) for p in prints}


def test_one_document_of_each_group_stays(documents, no_documents):
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect() if r["doc_id"] is not None) == [(False, i) for i in (0, 4, 6, 7, 8)]
    assert kept.where("doc_id is null").count() == 1
    assert simhash.keep_one_per_group(no_documents).count() == 0


def test_near_duplicates_build_no_table_in_the_driver(spark, documents):
    """With no size of broadcast table allowed, any broadcast join would fail."""
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1b")
    try:
        groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents).collect()}
        assert groups[5] == groups[4] == 4 and groups[2] == groups[1] == 0
        assert simhash.keep_one_per_group(documents).count() == 6
        links = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
        assert {r["root"] for r in simhash.connected_components(links).collect()} == {0}
    finally:
        spark.conf.unset(limit)


def test_shards_are_even_numbered_without_gaps_and_move_little(spark, documents, no_documents):
    rows = sharding.shard_documents(documents, shards=3).collect()
    assert len(rows) == 10
    for shard in {r["shard"] for r in rows}:
        places = sorted(r["row"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))
    assert {r["text_crc32"] for r in rows if r["doc_id"] == 0} == {zlib.crc32(b"")}
    assert sharding.shard_documents(no_documents, shards=3).count() == 0
    weights = {s: 100 + s % 7 for s in range(1000)}
    before = sharding.assign_slots(weights, 10)
    after = sharding.assign_slots(weights, 11, before)
    loads = Counter()
    for slot, shard in after.items():
        loads[shard] += weights[slot]
    assert max(loads.values()) <= 1.01 * sum(weights.values()) / 11
    assert sum(after[s] != before[s] for s in weights) < 150


def test_slot_map_keeps_versions(spark, tmp_path):
    sizes = spark.createDataFrame([(s, 10, 1) for s in range(20)], "slot int, bytes long, rows long")
    first = {r["version"] for r in sharding.rebalance(spark, sizes, 4, str(tmp_path / "map")).collect()}
    second = {r["version"] for r in sharding.rebalance(spark, sizes, 5, str(tmp_path / "map")).collect()}
    assert (first, second) == ({1}, {2})


def test_top_products_match_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(3000, 20)) * random.choice([0.1, 1, 1, 5], (3000, 1))
    vectors[50:90] = vectors[49]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [1.0, None] * 10), (5002, [float("nan")] * 20), (None, [9.0] * 20), (5003, [float("inf")] * 20)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    found = products.top_products(df, df.where("vec_id % 50 = 0"), k=7).collect()
    whole = np.floor(64 * vectors).astype(int)
    expected = []
    for q in range(0, 3000, 50):
        product = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(3000), -product)) if i != q][:7]
        expected += [(q, k + 1, i, product[i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    in_blocks = products.top_products(df, df.where("vec_id % 50 = 0"), k=7, block_rows=17).collect()
    assert sorted(map(tuple, in_blocks)) == expected
    assert products.top_products(df.limit(0), df.limit(0), k=7).count() == 0


def test_rows_that_repeat_the_query_id_take_no_neighbours_place():
    best = products.BestProducts(np.array([0]), np.array([[1.0]]), k=2)
    best.add(np.array([0, 0, 0, 0, 1, 2, 3]), np.array([[9.0], [9.0], [9.0], [9.0], [3.0], [2.0], [1.0]]))
    assert best.best[2].tolist() == [1, 2]


def test_network_gradient_matches_differences():
    random = np.random.default_rng(6)
    text, group = random.integers(0, 2048, 12), np.array([[10, 0]])
    model = RecurrentModel(flat=random.normal(0, 0.3, RecurrentModel().flat().size))
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    gradient, _ = next(model._windows(text, group, np.zeros((1, SHAPES["stay"][0]))))
    for name, at in (("stay", (3, 5)), ("stay", (2, 40)), ("enter", (int(text[2]), 20)), ("to_class", (int(text[4]) // 32, 1))):
        values = []
        for change in (1e-4, -1e-4):
            model.weights[name][at] += change
            values.append(model.score([text[1:11]], int(text[0]))[0] / 10)
            model.weights[name][at] -= change
        assert math.isclose((values[0] - values[1]) / 2e-4, gradient[name][at], rel_tol=1e-3, abs_tol=1e-6)


def test_language_model_counts_all_words_and_beats_them_on_other_texts(spark, documents, no_documents):
    random = np.random.default_rng(8)
    tongues = [[f"{a}{b}{end}" for a in "bcdfg" for b in "aeiou"] for end in ("en", "os")]
    texts = [" ".join(random.choice(tongues[i % 2], 60)) for i in range(600)]
    learnt = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:500])], "doc_id long, text string")
    other = spark.createDataFrame([(i, t) for i, t in enumerate(texts[500:])], "doc_id long, text string")
    model = language_model.fit_language_model(learnt, frequent=40)
    counts = Counter(w for t in texts[:500] for w in [*t.split(), ""])
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    rows = language_model.log_probability(other, model).collect()
    for row in rows:
        words = [*texts[500 + row["doc_id"]].split(), ""]
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 0.5) / total) for w in words))
        assert (row["n_tokens"], row["n_known"]) == (61, 61)
    assert sum(r["score"] for r in rows) > 0.95 * sum(r["base_score"] for r in rows)
    odd = language_model.log_probability(documents, model)
    assert odd.count() == 10 and odd.where("score > 0 or isnan(score)").count() == 0
    unfitted = language_model.fit_language_model(no_documents)
    assert language_model.log_probability(documents, unfitted).where(F.col("score").isNull() | F.isnan("score")).count() == 0
