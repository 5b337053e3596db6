import random

import numpy as np

from feedsmith.llm.weak_labels import estimate_accuracies, quality_scores


def test_accuracies_are_recovered_from_agreement():
    rng = np.random.default_rng(1)
    truth = rng.random(40_000) < 0.7
    real = [0.95, 0.9, 0.8, 0.6]
    votes = np.stack([np.where(rng.random(len(truth)) < 0.3, -1, np.where(rng.random(len(truth)) < a, truth, ~truth)) for a in real], axis=1)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior, accuracy = estimate_accuracies(patterns, counts)
    assert np.abs(accuracy.mean(axis=1) - real).max() < 0.04
    voted = (votes >= 0).any(axis=1)
    assert ((posterior[which.ravel()] > 0.5) == truth)[voted].mean() > 0.9


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 7)))
    rows = []
    for k in range(600):
        words = [word() for _ in range(80)]
        rows.append((k, " ".join(words) + "." if k % 3 else " ".join(w + rng.choice(["%%%", "***", "!!"]) for w in words), 1))
    rows += [(1000, None, 1), (1001, "", 1), (None, " ".join(word() for _ in range(90)), 1), (1, rows[1][1], 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pattern int")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 600, 5)] + [(0, None), (None, 1)], "doc_id long, quality int")
    for known in (labels, None, labels.limit(0)):
        found = quality_scores(documents, known).collect()
        assert len(found) == len(rows)
        wrong = [r for r in found if r.doc_id is not None and r.doc_id < 600 and r.good != (r.doc_id % 3 > 0)]
        assert len(wrong) <= 6
        assert not any(r.good for r in found if r.doc_id in (1000, 1001))
    assert quality_scores(documents.limit(0), labels).count() == 0


def test_texts_and_features_are_not_shuffled(spark, data_root, monkeypatch):
    from feedsmith.llm import weak_labels

    plans, write = [], weak_labels.materialize

    def noted(df, name):
        if name not in ("training-documents", "training-sample"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(weak_labels, "materialize", noted)
    monkeypatch.setattr(weak_labels, "TRAINING_DOCUMENTS", 100)
    tables = [spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("documents", "labels")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        result = quality_scores(*tables)
        plans.append(result._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plans[-1] and "Exchange" not in plans[0]
    joined = plans[-1].split("Exchange", 1)[1]  # what lies below: scores are computed before rows move
    assert "UDF" in joined and "hashpartitioning(doc_id" in joined
