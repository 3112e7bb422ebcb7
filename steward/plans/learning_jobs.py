"""Models over exam results and alarm remarks."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steward.operators import learning as ml
from steward.session import fresh_path
from steward.sources.readers import read_table

EXAM_FEATURES = ["score1", "score2"]
EXAM_SPLIT_SEED = 5043
TEXT_SPLIT_SEED = 123


def labelled_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exams with a result and both scores."""
    exams = read_table(spark, data_dir, "exam_results", ["exam_id", "score1", "score2", "result"])
    return exams.where(F.col("result").isNotNull() & F.col("score1").isNotNull() & F.col("score2").isNotNull())


def exam_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 0.7 / 0.3 split of labelled exams, seeded 5043 and independent of partitioning."""
    return ml.split_train_test(labelled_exams(spark, data_dir), "exam_id", (0.7, 0.3), EXAM_SPLIT_SEED) \
        .select("exam_id", "split")


def _split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    exams = ml.split_train_test(labelled_exams(spark, data_dir), "exam_id", (0.7, 0.3), EXAM_SPLIT_SEED)
    return ml.prepare_features(exams, EXAM_FEATURES, "result", keep=["exam_id", "split", "result"])


def exam_pass_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass probability and prediction for test exams from an elastic-net logistic model fit on the train rows."""
    data = _split_features(spark, data_dir)
    model = ml.fit_and_keep(Pipeline(stages=[ml.logistic_regression()]), data.where(F.col("split") == "train"),
                            fresh_path(spark, "exam_pass_logistic"))
    scored = model.transform(data.where(F.col("split") == "test"))
    p = ml.positive_probability(scored)
    return scored.select("exam_id", F.col(ml.LABEL).cast("int").alias("result"), p,
                         F.when(p > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def exam_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, accuracy and the hard-prediction area under ROC of the exam classifier."""
    return ml.classification_metrics(exam_pass_logistic(spark, data_dir), "result", "prediction")


def theory_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theory score fitted from practice hours by elastic-net linear regression."""
    exams = read_table(spark, data_dir, "exam_results", ["exam_id", "score1", "score2"])
    data = ml.prepare_features(exams.withColumn("target", F.col("score1")), ["score2"], "target",
                               keep=["exam_id", "score1"])
    model = ml.fit_and_keep(Pipeline(stages=[ml.linear_regression()]), data, fresh_path(spark, "theory_score_model"))
    return model.transform(data).select("exam_id", "score1", F.col("prediction").alias("fitted"))


def exam_pass_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted log priors and log feature probabilities of multinomial naive Bayes, one row per class present."""
    data = ml.prepare_features(labelled_exams(spark, data_dir), EXAM_FEATURES, "result")
    model = ml.fit_and_keep(Pipeline(stages=[ml.naive_bayes(0.01)]), data,
                            fresh_path(spark, "exam_naive_bayes")).stages[0]
    pi, theta = model.pi.toArray(), model.theta.toArray()
    params = spark.createDataFrame(
        [(k, float(pi[k]), float(theta[k][0]), float(theta[k][1])) for k in range(len(pi))],
        "label int, log_prior double, theta_score1 double, theta_score2 double")
    present = data.select(F.col("label").cast("int").alias("label")).distinct()
    return params.join(present, "label", "left_semi")


EXAM_PASS_NAIVE_BAYES_SQL = """
WITH t AS (SELECT result AS label, score1, score2 FROM exam_results
           WHERE result IS NOT NULL AND score1 IS NOT NULL AND score2 IS NOT NULL),
c AS (SELECT label, COUNT(*) AS n_c, SUM(score1) AS s1, SUM(score2) AS s2 FROM t GROUP BY label)
SELECT label, ln(n_c + 0.01) - ln((SELECT COUNT(*) FROM t) + 0.02) AS log_prior,
       ln(s1 + 0.01) - ln(s1 + s2 + 0.02) AS theta_score1, ln(s2 + 0.01) - ln(s1 + s2 + 0.02) AS theta_score2
FROM c
"""


def score_unlabelled_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score exams without a result with a pass model fit on all labelled exams, saved and loaded again."""
    from pyspark.ml.feature import VectorAssembler

    train = labelled_exams(spark, data_dir).select(
        *[F.col(c).cast("double").alias(c) for c in EXAM_FEATURES], F.col("result").cast("double").alias(ml.LABEL))
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=EXAM_FEATURES, outputCol=ml.FEATURES),
                                ml.logistic_regression()])
    model = ml.fit_and_keep(pipeline, train, fresh_path(spark, "exam_pass_model"))
    exams = read_table(spark, data_dir, "exam_results", ["exam_id", "score1", "score2", "result"])
    todo = exams.where(F.col("result").isNull() & F.col("score1").isNotNull() & F.col("score2").isNotNull()) \
        .select("exam_id", *[F.col(c).cast("double").alias(c) for c in EXAM_FEATURES])
    scored = model.transform(todo)
    p = ml.positive_probability(scored)
    return scored.select("exam_id", p, F.when(p > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def alarm_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm type predicted from remark text: TF-IDF over 500,000 hashed features and naive Bayes.

    A repeatable 0.8 / 0.2 split on the alarm id (seed 123); IDF weights and the model
    are learnt on the training rows only.
    """
    alarms = read_table(spark, data_dir, "equipment_alarms", ["id", "alarm_type", "remark"]) \
        .where(F.col("remark").isNotNull() & F.col("alarm_type").isNotNull())
    data = alarms.select("*", ml.split_column("id", (0.8, 0.2), TEXT_SPLIT_SEED, ["train", "test"]).alias("split"))
    model = ml.fit_and_keep(ml.text_classifier("remark", "alarm_type"), data.where(F.col("split") == "train"),
                            fresh_path(spark, "alarm_text_model"))
    scored = ml.label_text(model, model.transform(data.where(F.col("split") == "test")), "predicted_type")
    return scored.select("id", "alarm_type", "predicted_type")
