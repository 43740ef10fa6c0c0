"""Linear discriminant analysis (LDA), trained from a single per-class aggregation.

Each class is modelled as a Gaussian with its own mean and a shared covariance matrix. Spark
aggregates the sufficient statistics, and the model stores only a few coefficients per class.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.models.parameters import load_parameters, save_parameters

# Added to each feature's variance so a constant feature cannot make the covariance singular.
RIDGE = 1e-6

_CLASSES_TYPE = "array<struct<label: string, bias: double, weights: array<double>>>"


@dataclass
class Discriminant:
    """LDA model holding feature names, means for centring and imputation, and class coefficients."""

    inputs: list[str]
    centres: list[float]
    classes: list[dict]

    @classmethod
    def fit(
        cls, train_df: DataFrame, path: str, label_col: str, feature_cols: Sequence[str]
    ) -> "Discriminant":
        """Train a classifier for the string column ``label_col`` and save it to ``path``."""
        means = train_df.agg(
            *[F.coalesce(F.avg(name), F.lit(0.0)) for name in feature_cols]
        ).first()
        model = cls(list(feature_cols), list(means), [])
        features = [F.col(name) for name in feature_cols]
        moments = (
            train_df.withColumns(model._centred())
            .groupBy(label_col)
            .agg(
                F.count("*"),
                F.array(*map(F.avg, features)),
                F.array(
                    *[F.array(*[F.sum(a * b) for b in features]) for a in features]
                ),
            )
        )
        # Safe to collect: one small row per class, comparable in size to the model itself.
        if class_stats := sorted(moments.collect()):
            model.classes = _linear_scores(*zip(*class_stats, strict=True))
        save_parameters(train_df.sparkSession, path, asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Discriminant":
        """Load a model saved by ``fit``."""
        return cls(**load_parameters(spark, path))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``: the most likely class, or null if the training set was empty."""

        def score_class(params: Column) -> Column:
            terms = (
                F.col("_point")[i] * params["weights"][i]
                for i in range(len(self.inputs))
            )
            return F.struct(sum(terms, params["bias"]), params["label"].alias("label"))

        classes = F.from_json(F.lit(json.dumps(self.classes)), _CLASSES_TYPE)
        best_class = F.array_max(F.transform(classes, score_class))
        features_df = df.withColumn("_point", F.array(*self._centred().values()))
        return features_df.select(*df.columns, best_class["label"].alias("prediction"))

    def _centred(self) -> dict[str, Column]:
        return {
            name: F.coalesce(F.col(name) - mean, F.lit(0.0))
            for name, mean in zip(self.inputs, self.centres, strict=True)
        }


def _linear_scores(
    labels: tuple, counts: tuple, means: tuple, gram_matrices: tuple
) -> list[dict]:
    """Return the bias and weights of each class's log-likelihood, omitting the shared term."""
    counts = np.array(counts, dtype=float)
    means = np.array(means)
    scatter = np.sum(gram_matrices, axis=0) - (means.T * counts) @ means
    covariance = scatter / counts.sum() + RIDGE * np.eye(len(scatter))
    weights = np.linalg.solve(covariance, means.T).T
    biases = np.log(counts) - (weights * means).sum(axis=1) / 2
    return [
        {"label": label, "bias": bias, "weights": coefficients}
        for label, bias, coefficients in zip(
            labels, biases.tolist(), weights.tolist(), strict=True
        )
    ]
