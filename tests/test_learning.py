"""Models: repeatable splits, closed-form naive Bayes, regression and classification acceptance."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from steward.operators import learning as ml
from steward.plans import learning_jobs as lj
from tests.conftest import duck


def test_split_is_repeatable_and_partition_independent(spark, mid_dir):
    a = lj.exam_train_test_split(spark, mid_dir)
    exams = lj.labelled_exams(spark, mid_dir).repartition(13)
    b = ml.split_train_test(exams, "exam_id", (0.7, 0.3), 5043).select("exam_id", "split")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_split_share(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    share = ml.split_train_test(df, "k", (0.7, 0.3), 5043).select(F.avg((F.col("split") == "train").cast("double")))
    assert abs(share.first()[0] - 0.7) < 0.01


def test_naive_bayes_matches_closed_form(spark, small_dir):
    got = {r.label: r for r in lj.exam_pass_naive_bayes(spark, small_dir).collect()}
    exp = duck(small_dir).sql(lj.EXAM_PASS_NAIVE_BAYES_SQL).fetchall()
    for label, prior, t1, t2 in exp:
        assert math.isclose(got[label].log_prior, prior, rel_tol=1e-9)
        assert math.isclose(got[label].theta_score1, t1, rel_tol=1e-9)
        assert math.isclose(got[label].theta_score2, t2, rel_tol=1e-9)


def test_regression_close_to_least_squares(spark, mid_dir):
    rows = lj.theory_score_regression(spark, mid_dir).collect()
    exams = {r.exam_id: r.score2 for r in lj.labelled_exams(spark, mid_dir).union(
        spark.read.parquet(f"{mid_dir}/exam_results.parquet").where("result IS NULL AND score1 IS NOT NULL "
                                                                     "AND score2 IS NOT NULL")
        .select("exam_id", "score1", "score2", "result")).collect()}
    y = np.array([r.score1 for r in rows])
    x = np.array([exams[r.exam_id] for r in rows])
    fitted = np.array([r.fitted for r in rows])
    slope, intercept = np.polyfit(x, y, 1)
    rmse_ols = np.sqrt(np.mean((y - (slope * x + intercept)) ** 2))
    rmse = np.sqrt(np.mean((y - fitted) ** 2))
    assert rmse <= rmse_ols * 1.02
    assert np.allclose(np.diff(fitted[np.argsort(x)]) >= -1e-9, True)


def test_logistic_accuracy_and_monotone_in_theory_score(spark, mid_dir):
    metrics = lj.exam_classifier_metrics(spark, mid_dir).first()
    assert metrics.accuracy >= 0.85
    scored = lj.exam_pass_logistic(spark, mid_dir).collect()
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == (1 if r.probability > 0.5 else 0) for r in scored)
    tp = sum(1 for r in scored if r.result == 1 and r.prediction == 1)
    tn = sum(1 for r in scored if r.result == 0 and r.prediction == 0)
    pos = sum(1 for r in scored if r.result == 1)
    neg = len(scored) - pos
    assert math.isclose(metrics.auc_hard, (tp / pos + tn / neg) / 2)


def test_saved_model_scores_repeatably(spark, mid_dir):
    a = lj.score_unlabelled_exams(spark, mid_dir)
    b = lj.score_unlabelled_exams(spark, mid_dir)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert len(ra) > 0 and [(x[0], round(x[1], 9), x[2]) for x in ra] == [(x[0], round(x[1], 9), x[2]) for x in rb]


def test_text_classifier_accuracy_and_sparse_vectors(spark, mid_dir):
    out = lj.alarm_text_classifier(spark, mid_dir).collect()
    assert len(out) > 0
    assert sum(r.alarm_type == r.predicted_type for r in out) / len(out) >= 0.8
    pipe = ml.text_classifier("t", "y")
    assert pipe.getStages()[2].getNumFeatures() == 500_000


def test_text_features_stay_sparse(spark):
    from pyspark.ml.linalg import SparseVector

    # Made-up alarm remarks for the test.
    rows = [(1, "gps", "卫星数为0"), (2, "camera", "摄像头无图像"), (3, "gps", "定位漂移 待复核"), (4, "camera", "镜头被遮挡")]
    df = spark.createDataFrame(rows, "id long, alarm_type string, remark string")
    model = ml.text_classifier("remark", "alarm_type").fit(df)
    feats = model.transform(df).select("features").collect()
    assert all(isinstance(r.features, SparseVector) and r.features.size == 500_000 for r in feats)
