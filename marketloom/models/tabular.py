"""Linear or logistic regression on numeric features and high-cardinality id columns.

Ids, such as seller ids, are target encoded. An id's encoding (its "effect") is the mean deviation
of its training rows from the global mean, smoothed towards 0 for rare ids. Encodings are stored as
tables and joined, so the model need not fit in one machine's memory. Scoring is a column expression.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import is_finite
from marketloom.models.parameters import load_parameters, save_parameters
from marketloom.runtime import cached, run_concurrently
from marketloom.sources import files
from marketloom.sources.parquet_files import replace_table

# Smoothing strength: the encoding of an id with this many rows is shrunk by half.
PRIOR_ROWS = 10
# Numeric features are clipped to this many standard deviations from the mean.
MAX_STDDEVS = 8
REGULARIZATION = 1e-3
MAX_ITERATIONS = 40
TOLERANCE = 1e-5


@dataclass
class NumericFeature:
    """A numeric feature with outlier clipping and mean imputation of null or non-finite values."""

    column: str
    mean: float
    spread: float

    def value(self) -> Column:
        """Return the clipped and imputed feature column."""
        max_deviation = self.spread * MAX_STDDEVS
        low = F.lit(self.mean - max_deviation)
        high = F.lit(self.mean + max_deviation)
        clipped = F.least(F.greatest(self.column, low), high)
        return F.when(is_finite(self.column), clipped).otherwise(self.mean)


@dataclass
class TabularModel:
    """A trained model saved under ``path``, with one weight per numeric feature and id column."""

    path: str
    logistic: bool
    numbers: list[NumericFeature]
    ids: list[str]
    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        path: str,
        numeric_cols: Sequence[str],
        id_cols: Sequence[str] = (),
        logistic: bool = False,
        effect_on: str = "label",
    ) -> "TabularModel":
        """Fit the model to the ``label`` column and save it, overwriting any existing model.

        Target encodings are computed on ``effect_on``, which may be a less noisy proxy for the label.
        If the training set is empty or the label is constant, the model predicts a constant.
        """
        spark = train_df.sparkSession
        train_df = train_df.filter(is_finite("label"))
        stats = _compute_training_stats(train_df, numeric_cols, effect_on)
        features = list(map(NumericFeature, numeric_cols, stats.means, stats.spreads))
        baseline = stats.log_odds if logistic else stats.label_mean
        model = cls(
            path,
            logistic,
            features,
            list(id_cols),
            [0.0] * (len(numeric_cols) + len(id_cols)),
            baseline,
        )

        # Invalidate the saved parameters so readers cannot combine old ones with new encodings.
        save_parameters(spark, path, None)
        deviation = F.coalesce(F.col(effect_on) - stats.centre, F.lit(0.0))
        run_concurrently(
            spark,
            [partial(model._store_effects, train_df, c, deviation) for c in id_cols],
        )
        if stats.varies:
            # Use leave-one-out encoding to limit target leakage.
            model._learn_weights(model._with_effects(train_df, deviation, own_rows=1))
        save_parameters(spark, path, asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TabularModel":
        """Load a model saved by ``fit``."""
        params = load_parameters(spark, path)
        features = [
            NumericFeature(**feature_params) for feature_params in params["numbers"]
        ]
        return cls(**{**params, "path": path, "numbers": features})

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``: the label's expected value, or its probability if logistic."""
        terms = (
            value * weight
            for value, weight in zip(self._inputs(), self.weights, strict=True)
        )
        score = sum(terms, F.lit(self.intercept))
        prediction = 1 / (1 + F.exp(-score)) if self.logistic else score
        encoded = self._with_effects(df, F.lit(0.0), own_rows=0)
        return encoded.select(*df.columns, prediction.alias("prediction"))

    def _inputs(self) -> list[Column]:
        encodings = [F.col(f"{id_col}_effect") for id_col in self.ids]
        return [feature.value() for feature in self.numbers] + encodings

    def _learn_weights(self, train_df: DataFrame) -> None:
        if self.logistic:
            estimator = LogisticRegression(maxIter=MAX_ITERATIONS, tol=TOLERANCE)
        else:
            estimator = LinearRegression(solver="normal")
        # Both estimators scan the data more than once, so cache it to avoid recomputing the joins.
        with cached(
            train_df.select("label", F.array(*self._inputs()).alias("inputs"))
        ) as examples:
            vectors = examples.select(
                "label", array_to_vector(F.col("inputs")).alias("features")
            )
            fitted = estimator.setRegParam(REGULARIZATION).fit(vectors)
        self.weights = fitted.coefficients.toArray().tolist()
        self.intercept = float(fitted.intercept)

    def _effects_path(self, id_col: str) -> str:
        # One table per id column lets Spark broadcast the low-cardinality ones.
        return files.join(self.path, "effects", id_col)

    def _store_effects(
        self, train_df: DataFrame, id_col: str, deviation: Column
    ) -> None:
        grouped = train_df.filter(F.isnotnull(id_col)).groupBy(id_col)
        id_stats = grouped.agg(
            F.count("*").alias("_rows"), F.sum(deviation).alias("_sum")
        )
        replace_table(id_stats, self._effects_path(id_col))

    def _with_effects(
        self, df: DataFrame, own_deviation: Column, own_rows: int
    ) -> DataFrame:
        encoding = (F.col("_sum") - own_deviation) / (
            F.col("_rows") + (PRIOR_ROWS - own_rows)
        )
        dtypes = dict(df.dtypes)
        for id_col in self.ids:
            schema = f"{id_col} {dtypes[id_col]}, _rows bigint, _sum double"
            id_stats = df.sparkSession.read.schema(schema).parquet(
                self._effects_path(id_col)
            )
            df = (
                df.join(id_stats, id_col, "left")
                .withColumn(f"{id_col}_effect", F.coalesce(encoding, F.lit(0.0)))
                .drop("_rows", "_sum")
            )
        return df


def _compute_training_stats(
    train_df: DataFrame, numeric_cols: Sequence[str], effect_on: str
) -> Row:
    """Compute feature means, standard deviations and label statistics in a single pass."""

    def coalesce_to_zero(statistic: Column) -> Column:
        return F.coalesce(statistic.cast("double"), F.lit(0.0))

    finite_values = [
        F.when(is_finite(name), F.col(name).cast("double")) for name in numeric_cols
    ]
    positives = F.sum("label")
    row_count = F.count("*")
    return train_df.agg(
        F.array(*[coalesce_to_zero(F.avg(value)) for value in finite_values]).alias(
            "means"
        ),
        F.array(
            *[coalesce_to_zero(F.stddev_pop(value)) for value in finite_values]
        ).alias("spreads"),
        coalesce_to_zero(F.avg(effect_on)).alias("centre"),
        coalesce_to_zero(F.avg("label")).alias("label_mean"),
        coalesce_to_zero(
            F.log(F.try_divide(positives + 1, row_count - positives + 1))
        ).alias("log_odds"),
        (F.min("label") < F.max("label")).alias("varies"),
    ).first()
