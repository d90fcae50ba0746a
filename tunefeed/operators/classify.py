"""Predicting a record's theme from its artist and title with Spark ML.

Features are hashed tokens of the normalized artist and of the
(artist, title) pair, plus the title itself: a song published in several
objects usually keeps its theme, and an artist leans towards some themes.
A multinomial naive Bayes model learns in one pass over the data and
predicts with a vectorized JVM transform; a record with only unseen tokens
falls back to the label prior.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18


def theme_tokens(artist_form: str = "norm_artist", title_form: str = "title_form") -> Column:
    """Tokens of a record: ``a:<artist>``, ``s:<artist>|<title>`` and ``t:<title>``."""
    a = F.coalesce(F.col(artist_form), F.lit(""))
    t = F.coalesce(F.col(title_form), F.lit(""))
    tokens = F.array(
        F.concat(F.lit("a:"), a),
        F.concat(F.lit("s:"), a, F.lit("|"), t),
        F.concat(F.lit("t:"), t),
    )
    return F.filter(tokens, lambda x: ~x.isin("a:", "s:|", "t:"))


def label_index(labels: list[str], label: str = "label") -> Column:
    """0-based position of the label in the sorted label list (null if absent)."""
    pos = F.array_position(F.array(*[F.lit(x) for x in sorted(labels)]), F.col(label))
    return F.when(pos > 0, (pos - 1).cast("double"))


def index_label(labels: list[str], prediction: str = "prediction") -> Column:
    """The label at a predicted index."""
    return F.element_at(F.array(*[F.lit(x) for x in sorted(labels)]), F.col(prediction).cast("int") + 1)


def theme_pipeline(smoothing: float = 0.1) -> Pipeline:
    """Hash tokens into a sparse vector and fit naive Bayes on it."""
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="label_idx", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tf, nb])


def fit_theme_model(train: DataFrame, labels: list[str]) -> PipelineModel:
    return theme_pipeline().fit(train.withColumn("label_idx", label_index(labels)))


def predict(model: PipelineModel, rows: DataFrame, labels: list[str]) -> DataFrame:
    """Rows with a ``predicted`` label column."""
    return model.transform(rows).withColumn("predicted", index_label(labels))


def accuracy(model: PipelineModel, holdout: DataFrame, labels: list[str]) -> tuple[float, float]:
    """(accuracy, share of the most common label) on labelled rows."""
    scored = predict(model, holdout, labels)
    row = scored.agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("acc"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    top = holdout.groupBy("label").count().orderBy(F.col("count").desc()).first()
    base = 0.0 if not row["n"] else top["count"] / row["n"]
    return float(row["acc"] or 0.0), float(base)
