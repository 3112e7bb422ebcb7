"""MLlib models over tables: feature preparation, repeatable splits, fitting, scoring, evaluation.

Fitting is MLlib's distributed optimisation; only model parameters (a few numbers
per feature and class) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steward.columns import col

FEATURES = "features"
LABEL = "label"
HASH_BUCKETS = 10_000_000
#: Rows that one task of a clustering takes before another is worth its result.
ROWS_EACH = 250_000


def prepare_features(df: DataFrame, features: Sequence[str], label: str | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Cast features (and the label) to double and assemble a ``features`` vector.

    Rows with a NULL feature or label are left out.
    """
    cols = [col(f).cast("double").alias(f) for f in features]
    out = df.select(*[col(k) for k in keep if k not in features and k != label], *cols,
                    *([col(label).cast("double").alias(LABEL)] if label else []))
    out = out.dropna(subset=list(features) + ([LABEL] if label else []))
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES).transform(out)


def split_column(key: str | Column, weights: Sequence[float], seed: int, names: Sequence[str]) -> Column:
    """Split name per row from a hash of the row's key and a seed.

    The same key and seed always give the same split, however the table is
    partitioned; shares follow the normalised weights.
    """
    if len(weights) != len(names) or not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("need one non-negative weight per split name")
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.lit(seed), col(key)), F.lit(HASH_BUCKETS)) / F.lit(float(HASH_BUCKETS))
    out = F.lit(names[-1])
    bound = 0.0
    cuts = []
    for w, n in zip(weights[:-1], names[:-1]):
        bound += w / total
        cuts.append((bound, n))
    for bound, n in reversed(cuts):
        out = F.when(u < F.lit(bound), F.lit(n)).otherwise(out)
    return out


def split_train_test(df: DataFrame, key: str, weights: Sequence[float] = (0.7, 0.3), seed: int = 5043,
                     name: str = "split") -> DataFrame:
    """Add a repeatable ``train``/``test`` split column."""
    return df.select("*", split_column(key, weights, seed, ["train", "test"]).alias(name))


def linear_regression(max_iter: int = 10, reg_param: float = 0.3, elastic_net: float = 0.8) -> LinearRegression:
    """Elastic-net linear regression with intercept."""
    return LinearRegression(featuresCol=FEATURES, labelCol=LABEL, maxIter=max_iter, regParam=reg_param,
                            elasticNetParam=elastic_net)


def logistic_regression(max_iter: int = 100, reg_param: float = 0.02, elastic_net: float = 0.8) -> LogisticRegression:
    """Binary elastic-net logistic regression."""
    return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, maxIter=max_iter, regParam=reg_param,
                              elasticNetParam=elastic_net, family="binomial")


def naive_bayes(smoothing: float = 0.01) -> NaiveBayes:
    """Multinomial naive Bayes (features must be non-negative)."""
    return NaiveBayes(featuresCol=FEATURES, labelCol=LABEL, smoothing=smoothing, modelType="multinomial")


def positive_probability(prediction: DataFrame, name: str = "probability") -> Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(prediction["probability"])[1].alias(name)


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows, accuracy and the area under ROC of hard 0/1 predictions, (TPR + TNR) / 2."""
    y, p = col(label), col(prediction)
    pos, neg = F.count_if(y == 1), F.count_if(y == 0)
    tp, tn = F.count_if((y == 1) & (p == 1)), F.count_if((y == 0) & (p == 0))
    return df.agg(
        F.count(F.lit(1)).alias("test_rows"),
        (F.count_if(y == p) / F.count(F.lit(1))).alias("accuracy"),
        ((tp / pos + tn / neg) / F.lit(2.0)).alias("auc_hard"),
    )


def text_classifier(text_col: str, label_col: str, num_features: int = 500_000, smoothing: float = 1.0) -> Pipeline:
    """Lower-cased whitespace tokens, hashed term counts, IDF weights, multinomial naive Bayes.

    Vectors stay sparse end to end. The label is indexed to class numbers and the
    prediction mapped back to the label text as ``predicted_<label>``.
    """
    indexer = StringIndexer(inputCol=label_col, outputCol=LABEL, handleInvalid="error")
    tokens = Tokenizer(inputCol=text_col, outputCol="__tokens")
    tf = HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=num_features)
    idf = IDF(inputCol="__tf", outputCol=FEATURES)
    nb = NaiveBayes(featuresCol=FEATURES, labelCol=LABEL, smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[indexer, tokens, tf, idf, nb])


def label_text(model: PipelineModel, prediction: DataFrame, output: str) -> DataFrame:
    """Map numeric predictions back to the label text the indexer learnt."""
    labels = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol=output, labels=labels).transform(prediction)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline (overwriting)."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline for scoring."""
    return PipelineModel.load(path)


def fit_and_keep(pipeline: Pipeline, data: DataFrame, path: str) -> PipelineModel:
    """Fit, save the fitted pipeline to ``path`` and return the saved copy, loaded back.

    Scoring with the loaded copy keeps training-time state (such as a fitted model's
    training summary, which refers to the session) out of the tasks that score rows.
    """
    save_model(pipeline.fit(data), path)
    return load_model(path)


def standardise(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each feature with mean 0 and standard deviation 1 over all rows; a constant one is 0, NULL counts as the mean."""
    facts = df.agg(*[f(col(c)).alias(f"{n}_{i}") for i, c in enumerate(features) for n, f in (("mean", F.avg), ("count", F.count))],
                   F.count(F.lit(1)).alias("rows"), *[F.var_pop(col(c)).alias(f"var_{i}") for i, c in enumerate(features)]).first()
    for i, c in enumerate(features):
        mean, spread = facts[f"mean_{i}"], ((facts[f"var_{i}"] or 0) * facts[f"count_{i}"] / max(facts["rows"], 1)) ** 0.5
        scaled = (col(c) - F.lit(mean)) / F.lit(spread) if spread > 1e-12 * max(1, abs(mean or 0)) else F.lit(0.0)
        df = df.withColumn(c, F.coalesce(scaled, F.lit(0.0)))
    return df


def cluster_rows(df: DataFrame, features: Sequence[str], clusters: int, name: str = "cluster", starts: int = 5) -> DataFrame:
    """Add the number of each row's cluster, found by k-means: the best of several starts.

    Only the centres reach the driver, once for each task and step, so that a task takes ``ROWS_EACH`` rows
    however finely the table is partitioned. Rows take the nearest centre, the first of equally near ones, so
    equal rows share a cluster. A table without rows stays as it is.
    """
    data = VectorAssembler(inputCols=list(features), outputCol=FEATURES).transform(df).select(FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = data.count()
        if not rows:
            return df.withColumn(name, F.lit(0))
        few = data.coalesce(-(-rows // ROWS_EACH))
        fits = [KMeans(k=clusters, seed=seed, maxIter=200, tol=1e-6, featuresCol=FEATURES).fit(few) for seed in range(1, starts + 1)]
        centres = min(fits, key=lambda m: m.summary.trainingCost).clusterCenters()
    finally:
        data.unpersist()
    far = F.array(*[sum((col(c) - F.lit(float(x))) ** 2 for c, x in zip(features, centre)) for centre in centres])
    return df.withColumn(name, (F.array_position(far, F.array_min(far)) - 1).cast("int"))
