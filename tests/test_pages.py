import math

import numpy as np
from pyspark.sql import functions as F

from kestrel.functions.features import clamp_non_negative, clean_array
from kestrel.plans import pages as P

from conftest import assert_same_rows


def _majority(rows, attr="label"):
    vals = [getattr(r, attr) for r in rows]
    return max(vals.count(v) for v in set(vals)) / len(vals)


def test_clean_example(spark):
    df = spark.createDataFrame([(['"?"', "-1.5", "2"],), (["x", "1"],)], "f array<string>")
    got = [r[0] for r in df.select(clean_array(F.col("f"))).collect()]
    assert got[0] == [0.0, -1.5, 2.0] and got[1] == [None, 1.0]
    nn = df.select(clamp_non_negative(clean_array(F.col("f")))).collect()[0][0]
    assert nn == [0.0, 0.0, 2.0]


def test_cleaning_queries_match_sql(spark, sf001):
    assert_same_rows(P.clean_labeled_pages_job(spark, sf001), P.CLEAN_LABELED_PAGES_SQL, sf001, ["labeled_pages"])
    assert_same_rows(P.page_feature_summary_job(spark, sf001), P.PAGE_FEATURE_SUMMARY_SQL, sf001, ["labeled_pages"])
    assert_same_rows(P.page_category_features_job(spark, sf001), P.PAGE_CATEGORY_FEATURES_SQL, sf001,
                     ["labeled_pages"])


def test_standardize_matches_numpy(spark, sf001):
    pages = P.clean_pages(spark, sf001).orderBy("page_id").collect()
    x = np.array([r.features for r in pages])
    std = x.std(0, ddof=1)
    want = np.where(std == 0, 0.0, (x - x.mean(0)) / np.where(std == 0, 1, std))
    got = {r.page_id: r.scaled for r in P.standardize_page_features_job(spark, sf001).collect()}
    for r, w in zip(pages, want):
        assert np.allclose(got[r.page_id], w, atol=1e-9)


def test_index_page_features(spark, sf001):
    rows = P.index_page_features_job(spark, sf001).collect()
    pages = {r.page_id: r for r in P.clean_pages(spark, sf001).collect()}
    cats = rows[0].categorical
    x = np.array([pages[r.page_id].features for r in rows])
    for d in range(22):
        vals = sorted(set(x[:, d]))
        assert (d in cats) == (len(vals) <= 4)
        if d in cats:
            order = ([0.0] if 0.0 in vals else []) + [v for v in vals if v != 0.0]
            code = {v: float(i) for i, v in enumerate(order)}
            assert all(r.indexed[d] == code[pages[r.page_id].features[d]] for r in rows)
    labels = [pages[r.page_id].label for r in rows]
    top = max(set(labels), key=lambda v: (labels.count(v), -v))
    assert all((r.label_index == 0.0) == (pages[r.page_id].label == top) for r in rows)


def test_naive_bayes_closed_form(spark, sf001):
    got = {r.label: r for r in P.page_naive_bayes_job(spark, sf001).collect()}
    pages = P.clean_pages(spark, sf001).collect()
    x = np.maximum(np.array([r.features for r in pages]), 0)
    y = np.array([r.label for r in pages])
    labels = sorted(set(y))
    for c in labels:
        nc = (y == c).sum()
        assert math.isclose(got[c].log_prior, math.log(nc + 1) - math.log(len(y) + len(labels)), rel_tol=1e-9)
        s = x[y == c].sum(0)
        assert np.allclose(got[c].log_theta, np.log(s + 1) - np.log(s.sum() + 22))
    scores = np.stack([got[c].log_prior + x @ np.array(got[c].log_theta) for c in labels], 1)
    acc = (np.array(labels)[scores.argmax(1)] == y).mean()
    assert math.isclose(got[labels[0]].train_accuracy, acc)


def test_single_models(spark, sf001):
    rows = P.page_logistic_in_sample_job(spark, sf001).collect()
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in rows)
    acc = np.mean([r.prediction == r.label for r in rows])
    assert acc >= _majority(rows) - 0.01
    rows = P.page_linear_svm_job(spark, sf001).collect()
    assert all((r.prediction == 1.0) == (r.margin > 0) for r in rows)
    assert np.mean([r.prediction == r.label for r in rows]) >= _majority(rows) - 0.01
    rows = P.page_entropy_tree_job(spark, sf001).collect()
    assert np.mean([r.prediction == r.label for r in rows]) >= _majority(rows)
    rows = P.page_category_multinomial_job(spark, sf001).collect()
    k = len({r.category_index for r in rows})
    assert all(0 <= r.prediction < k for r in rows)
    assert np.mean([r.prediction == r.category_index for r in rows]) >= _majority(rows, "category_index") - 0.01
    rows = P.logistic_param_override_job(spark, sf001).collect()
    assert all((r.prediction == 1.0) == (r.probability > 0.55) for r in rows)
    assert np.mean([r.prediction == r.label for r in rows]) > _majority(rows)


def test_model_comparison(spark, sf001, tmp_path):
    rows = P.page_model_comparison_job(spark, sf001, out_dir=str(tmp_path / "cmp")).collect()
    assert len(rows) == 6
    labels = [r.label for r in P.clean_pages(spark, sf001).collect()]
    maj = max(labels.count(v) for v in set(labels)) / len(labels)
    for r in rows:
        assert r.accuracy >= maj - 0.01, r
        assert 0 <= r.roc_auc <= 1 and 0 <= r.pr_auc <= 1


def test_logistic_sweep(spark, sf001, tmp_path):
    rows = P.page_logistic_sweep_job(spark, sf001, out_dir=str(tmp_path / "sweep")).collect()
    assert len(rows) == 40
    by = {(r.reg, r.mix, r.iterations): r for r in rows}
    assert all(0 <= r.roc_auc <= 1 for r in rows)
    assert by[(0.0, 0.0, 50)].roc_auc >= by[(0.0, 0.0, 1)].roc_auc - 0.01


def test_holdouts(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.1"
    pages = P.clean_pages(spark, sf)
    n = pages.count()
    r = P.page_logistic_holdout_job(spark, sf, out_dir=str(tmp_path / "lr")).collect()[0]
    assert abs(r.test_rows / n - 0.3) <= 0.02
    train, test = P._holdout(pages, 7)
    major = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    assert r.accuracy >= test.filter(F.col("label") == major).count() / test.count() - 0.01
    t = P.page_tree_holdout_job(spark, sf, out_dir=str(tmp_path / "tree")).collect()[0]
    assert abs(t.test_rows / n - 0.3) <= 0.02
    train, test = P._holdout(pages, 11)
    major = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    assert t.test_error < test.filter(F.col("label") != major).count() / test.count()
    assert spark.read.text(str(tmp_path / "tree" / "tree")).count() > 0


def test_classification_metrics(spark, sf001):
    r = P.classification_metrics_job(spark, sf001).collect()[0]
    pages = P.clean_pages(spark, sf001).collect()
    y = np.array([p.label for p in pages])
    s = np.array([p.features[0] for p in pages])
    pred = (s > 0.5).astype(float)
    assert math.isclose(r.accuracy, (pred == y).mean()) and math.isclose(r.error, 1 - r.accuracy)
    f1 = 0.0
    for c in set(y) | set(pred):
        tp = ((pred == c) & (y == c)).sum()
        d = (y == c).sum() + (pred == c).sum()
        f1 += (2 * tp / d if d else 0) * (y == c).sum() / len(y)
    assert math.isclose(r.weighted_f1, f1)
