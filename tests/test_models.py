"""Features, labels, the exact split, class weights and the forest's laws."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.jobs import models as jobs
from ioclake.ml import evaluation, features, forest, store
from ioclake.plans import models as plans
from ioclake.session import read_table
from ioclake.sources.store import latest_snapshot as stored_latest


def stored(spark, rows):
    return spark.createDataFrame(
        [(f"r{i}", src, itype, f"v{i}", threat, sev, score, country, tags, desc, None, None, None, "run")
         for i, (src, itype, threat, sev, score, country, tags, desc) in enumerate(rows)],
        schemas.STORED,
    )


def test_feature_edge_cases(spark):
    rows = stored(spark, [("virustotal", "ip_address", "phishing", "bogus", float("nan"), "JP", "phish",
                           "x" * 600),
                          ("otx", None, None, None, None, None, None, None)])
    got = features.threat_features(rows).orderBy("indicator_value").collect()
    first = got[0].asDict()
    assert not any(first[f"type_{t}"] for t in features.INDICATOR_TYPES)
    assert first["country_other"] == 1.0 and first["has_country"] == 1.0
    assert first["tag_phishing"] == 0.0 and first["desc_length"] == 1.0
    assert first["severity_score"] == 0.0 and first["threat_phishing"] == 1.0
    assert all(v in (0.0, 1.0) for k, v in got[1].asDict().items() if k not in ("source", "indicator_value"))
    labels = features.severity_labels(rows).collect()
    assert [r.label for r in labels] == [0, 0]


def test_gate_skips_small_tables(spark):
    rows = stored(spark, [("otx", "ip", "malware", "low", 1.0, "", "", "")] * 49)
    gate = features.training_gate(features.labelled_rows(rows)).collect()
    assert {r.decision for r in gate} == {"skip"}


def test_quotas_by_largest_remainder():
    assert sum(features.test_quotas({0: 100, 1: 200, 2: 182}).values()) == 97
    assert features.test_quotas({0: 3, 1: 2}) == {0: 1, 1: 0}
    assert features.test_quotas({0: 1, 1: 1, 2: 1, 3: 1, 4: 1}) == {0: 1, 1: 0, 2: 0, 3: 0, 4: 0}


def test_split_is_exact_and_partition_independent(spark):
    rows = stored(spark, [("otx", "ip", "malware", sev, 1.0, "", "", "")
                          for sev in ["low"] * 300 + ["high"] * 150 + ["critical"] * 32])
    labelled = features.labelled_rows(rows)
    a = features.stratified_split(labelled, 42)
    b = features.stratified_split(labelled.repartition(7), 42)
    key = ["indicator_value", "is_test"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    assert a.filter("is_test").count() == 97
    per_label = Counter(r.label for r in a.filter("is_test").collect())
    # floor(97 n_l / 482) = 60, 30, 6; the spare row goes to the largest remainder (critical).
    assert per_label == {1: 60, 3: 30, 4: 7}
    folds = Counter((r.label, r.fold) for r in features.assign_folds(labelled, 42).collect())
    for label in (1, 3, 4):
        sizes = [folds[(label, f)] for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_split_and_folds_do_not_depend_on_the_number_of_buckets(spark, monkeypatch):
    labelled = features.labelled_rows(stored(spark, [("otx", "ip", "malware", "low", 1.0, "", "", "")] * 300))

    def found():
        split = features.assign_folds(features.stratified_split(labelled), features.SEED)
        return sorted(map(tuple, split.select("indicator_value", "is_test", "fold").collect()))

    whole = found()
    monkeypatch.setattr(features, "ROWS_PER_BUCKET", 40)
    assert found() == whole


def test_class_weights_example(spark):
    rows = stored(spark, [("otx", "ip", "malware", sev, 1.0, "", "", "") for sev in ["low"] * 6 + ["high"] * 2])
    weights = {r.label: r.weight for r in features.class_weights(features.labelled_rows(rows)).collect()}
    assert weights == pytest.approx({1: 2 / 3, 3: 2.0})


def test_block_decision(spark):
    df = spark.createDataFrame(
        [("otx", "a", s) for s in ["info", "low", "medium", "high", "critical", "other", None]],
        "source string, indicator_value string, predicted_severity string",
    )
    got = [(r.predicted_score, r.block_recommended) for r in features.block_decision(df).collect()]
    assert got == [(0.5, False), (3.0, False), (5.5, False), (8.0, True), (9.5, True), (None, False),
                   (None, False)]


def test_report_has_all_five_classes(spark):
    # The golden confusion counts of a published evaluation.
    cells = [(1, 1, 1), (1, 0, 1), (2, 2, 66), (2, 3, 1), (3, 3, 8), (4, 4, 20)]
    pairs = spark.createDataFrame([(l, p) for l, p, n in cells for _ in range(n)], "label int, prediction int")
    report = {r["class"]: r for r in evaluation.classification_report(spark, pairs).collect()}
    assert report["accuracy"].precision == pytest.approx(0.979381, abs=1e-6)
    assert report["macro avg"].precision == pytest.approx(0.777778, abs=1e-6)
    assert report["macro avg"].recall == pytest.approx(0.697015, abs=1e-6)
    assert report["macro avg"].f1 == pytest.approx(0.720065, abs=1e-6)
    assert report["weighted avg"].f1 == pytest.approx(0.983082, abs=1e-6)
    assert report["0"].support == 0 and report["0"].precision == 0.0


def test_training_scoring_and_reload(spark, sf01, scratch):
    models_dir = os.path.join(scratch, "models")
    history = read_table(spark, sf01, "threat_history")
    result = plans.training_run(spark, history, models_dir)
    report = {r["class"]: r for r in result.report.collect()}
    assert report["accuracy"].precision >= 0.9
    cv = result.cross_validation.collect()
    assert all(r.accuracy >= 0.9 for r in cv)
    assert sum(r.n_test for r in cv if r.fold is not None) == [r for r in cv if r.fold is None][0].n_test
    top = result.importances.collect()
    assert "severity_score" in [r.feature for r in top]
    assert [r.importance for r in top] == sorted([r.importance for r in top], reverse=True)
    metrics = store.metrics_table(spark, models_dir).collect()
    assert len(metrics) == 1 and metrics[0].is_latest
    scored = plans.score_latest(spark, history, models_dir)
    again = plans.score_latest(spark, history, models_dir)
    key = ["record_id", "indicator_value", "predicted_severity", "confidence"]
    assert Counter(map(tuple, scored.select(*key).collect())) == Counter(map(tuple, again.select(*key).collect()))
    agree = scored.agg(F.avg((F.col("severity") == F.col("predicted_severity")).cast("double"))).first()[0]
    assert agree >= 0.9
    assert scored.filter((F.col("confidence") < 0.2) | (F.col("confidence") > 1)).count() == 0


def test_missing_model_is_an_error(spark, scratch):
    with pytest.raises(store.ModelMissing):
        store.load_latest(spark, os.path.join(scratch, "none"))


def test_missing_training_table_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        jobs.training_gate(spark, scratch)


def test_vulnerability_rows_are_told_apart(spark, data_root):
    history = read_table(spark, os.path.join(data_root, "sf0.1"), "threat_history")
    labelled = features.labelled_rows(stored_latest(history)).cache()
    split = features.stratified_split(labelled, features.SEED).cache()
    weights = features.class_weights(split.filter("NOT is_test"))
    # Nearly all features are constant among these rows, so most nodes have to draw on.
    model = forest.fit(split.filter("NOT is_test"), weights)
    tested = forest.predict(model, split.filter("is_test").filter(F.col("source") == "nvd"))
    accuracy = tested.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert accuracy >= 0.9
