"""Out-of-fold propensity scores with Spark ML.

Users are split into ``k`` folds by a seeded hash of their id. For each fold a
model is fitted on the other folds and scores that fold, so no user's score
comes from a model that saw their label. Fitting is distributed by Spark ML;
the driver only holds the fitted model. The default model is a random forest
(robust to the mix of codes, shares and money amounts without scaling); a
regularised logistic regression is the simpler alternative.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_FEATURES = ("id", "user_id", "label")


def feature_columns(table: DataFrame, exclude: Sequence[str] = NOT_FEATURES) -> list[str]:
    numeric = ("int", "bigint", "double", "float", "smallint", "tinyint")
    return [c for c, t in table.dtypes
            if c not in exclude and (t in numeric or t.startswith("decimal"))]


def _pipeline(feats: list[str], model: str, seed: int) -> Pipeline:
    assemble = VectorAssembler(inputCols=feats, outputCol="_raw", handleInvalid="keep")
    if model == "forest":
        forest = RandomForestClassifier(featuresCol="_raw", labelCol="label", numTrees=200, maxDepth=5,
                                        seed=seed).setProbabilityCol("_p")
        return Pipeline(stages=[assemble, forest])
    if model == "logistic":
        return Pipeline(stages=[
            assemble,
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.05, maxIter=100,
                               probabilityCol="_p"),
        ])
    raise ValueError(f"unknown model {model!r}: use 'forest' or 'logistic'")


def _numbers(table: DataFrame, feats: Sequence[str], *others: F.Column | str) -> DataFrame:
    return table.select("id", *others, *[F.col(c).cast("double").alias(c) for c in feats]).fillna(0.0, list(feats))


def _fold(seed: int, folds: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(folds))


def fit_folds(table: DataFrame, seed: int = 17, folds: int = 5, model: str = "forest") -> list[PipelineModel]:
    """A model for each fold of users, fitted on the rows of all other folds."""
    feats = feature_columns(table)
    data = _numbers(table, feats, F.col("label").cast("int").alias("label"))
    pipeline = _pipeline(feats, model, seed)
    return [pipeline.fit(data.where(_fold(seed, folds) != k)) for k in range(folds)]


def fit_whole(table: DataFrame, seed: int = 17, model: str = "logistic") -> PipelineModel:
    """One model fitted on all rows, for scoring rows of a later time."""
    feats = feature_columns(table)
    return _pipeline(feats, model, seed).fit(_numbers(table, feats, F.col("label").cast("int").alias("label")))


def score_folds(models: Sequence[PipelineModel], table: DataFrame, seed: int = 17, keep: Sequence[str] = ()) -> DataFrame:
    """``(id, keep..., score)``: each row's score from the model fitted without that user's fold.

    A user outside the training rows belongs to a fold just as well. ``seed`` is
    the one that the models were fitted with.
    """
    feats = models[0].stages[0].getInputCols()
    data = _numbers(table, feats, *keep)
    scored = [fitted.transform(data.where(_fold(seed, len(models)) == k)).select("id", *keep, vector_to_array("_p")[1].alias("score"))
              for k, fitted in enumerate(models)]
    return reduce(DataFrame.unionByName, scored)


def save_models(models: Sequence[PipelineModel], path: str) -> None:
    """Save the models of all folds in new folders under ``path``."""
    for k, fitted in enumerate(models):
        fitted.save(f"{path}/fold-{k}")


def load_models(path: str, folds: int = 5) -> list[PipelineModel]:
    return [PipelineModel.load(f"{path}/fold-{k}") for k in range(folds)]


def out_of_fold_scores(table: DataFrame, seed: int = 17, folds: int = 5, model: str = "forest") -> DataFrame:
    """``(id, label, score)``: each user's score from the model fitted without their fold."""
    labelled = table.withColumn("label", F.col("label").cast("int"))
    return score_folds(fit_folds(table, seed, folds, model), labelled, seed, keep=["label"])


def roc_auc(scores: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``label``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scores.select(F.col("score").cast("double"), F.col("label").cast("double")))
