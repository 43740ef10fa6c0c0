"""Classify reviews as complaints using only their text."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.times import wall_clock
from marketloom.models.parameters import (
    TRAINING_CUTOFF,
    load_parameters,
    save_parameters,
)
from marketloom.runtime import materialize, new_scratch_path
from marketloom.sources import files
from marketloom.sources.shop import Source, open_shop

# Number of hash buckets. Feature hashing keeps the model size independent of the vocabulary.
WORD_BUCKETS = 2**15
# Additive smoothing: the pseudocount for each word in each class.
SMOOTHING = 10.0

MESSAGE = "review_comment_message"
# A word in any script, or a single symbol such as an emoji.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"
_PIPELINE = "pipeline"


def label_complaint_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate and label reviews that have a creation date and a message.

    ``complaint`` is 1 for scores 1-2, 0 for scores 3-5 and null otherwise.
    """
    score = F.col("review_score")
    valid_reviews = reviews.filter(
        F.isnotnull("review_creation_date") & (F.col(MESSAGE) != "")
    )
    complaint = F.when(score.between(1, 2), 1).when(score.between(3, 5), 0)
    return valid_reviews.distinct().withColumn("complaint", complaint)


@dataclass
class ComplaintModel:
    """Naive Bayes classifier over binary bag-of-words features.

    Complaints are rare, and smoothing would bias every word towards the majority class. The
    pipeline is therefore trained with balanced class weights, and ``base_rate`` is applied as
    the prior when scoring.
    """

    pipeline: PipelineModel
    base_rate: float

    @classmethod
    def fit(cls, reviews: DataFrame, path: str) -> "ComplaintModel":
        """Train on the output of ``label_complaint_reviews`` and save the model to ``path``."""
        spark = reviews.sparkSession
        # Add one empty message per class in case a class is missing from the training data.
        placeholders = spark.range(2, numPartitions=1).select(F.lit(""), "id")
        labelled = reviews.select(MESSAGE, "complaint").filter(F.isnotnull("complaint"))
        train_df = materialize(labelled.union(placeholders))
        (base_rate,) = train_df.agg(F.avg("complaint")).first()
        class_prior = F.when(F.col("complaint") == 1, base_rate).otherwise(
            1 - base_rate
        )

        stages = [
            RegexTokenizer(
                inputCol=MESSAGE, outputCol="words", pattern=_TOKEN_PATTERN, gaps=False
            ),
            HashingTF(
                inputCol="words", outputCol="bag", numFeatures=WORD_BUCKETS, binary=True
            ),
            NaiveBayes(
                featuresCol="bag",
                labelCol="complaint",
                weightCol="weight",
                probabilityCol="chances",
                smoothing=SMOOTHING,
            ),
        ]
        pipeline = Pipeline(stages=stages).fit(
            train_df.withColumn("weight", 0.5 / class_prior)
        )
        save_parameters(spark, path, None)
        pipeline.write().overwrite().save(files.join(path, _PIPELINE))
        save_parameters(spark, path, {"base_rate": base_rate})
        return cls(pipeline, base_rate)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ComplaintModel":
        """Load a model saved by ``fit``."""
        parameters = load_parameters(spark, path)
        return cls(PipelineModel.load(files.join(path, _PIPELINE)), **parameters)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add a ``probability`` column with each message's complaint probability."""
        class_probs = vector_to_array(F.col("chances"))
        negative = class_probs[0] * (1 - self.base_rate)
        positive = class_probs[1] * self.base_rate
        probability = (positive / (positive + negative)).alias("probability")
        return self.pipeline.transform(reviews).select(*reviews.columns, probability)


def review_complaint_model(
    spark: SparkSession,
    source: Source,
    model: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict the complaint probability of each text review created on or after the cutoff."""
    reviews = label_complaint_reviews(open_shop(spark, source).reviews)
    is_before_cutoff = F.col("review_creation_date") < wall_clock(cutoff)
    path = model or new_scratch_path(spark, "complaint-model")
    if retrain:
        fitted_model = ComplaintModel.fit(reviews.filter(is_before_cutoff), path)
    else:
        fitted_model = ComplaintModel.load(spark, path)
    predictions = fitted_model.predict(reviews.filter(~is_before_cutoff))
    return predictions.select("review_id", "order_id", "complaint", "probability")
