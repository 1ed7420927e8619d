"""Predicting star ratings from review text with Spark ML.

Features come only from the review's body and headline: the same word
tokens as the keyword jobs, hashed into a fixed-width term-frequency vector and
weighted by inverse document frequency. A multinomial logistic regression
(trained with distributed L-BFGS) gives a probability for each star level, and
the prediction is the median of that distribution, which minimises the
expected absolute error.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.text import tokenize
from revscope.operators.quality import latest_versions
from revscope.session import materialize

# Width of the hashed term-frequency vector.
HASHED_FEATURES = 1 << 16
# Reviews written before this day train the model; later ones are predicted.
DEFAULT_SPLIT_DATE = "2015-01-01"


def text_features(reviews: DataFrame) -> DataFrame:
    """Add ``words``: tokens of the headline followed by tokens of the body."""
    return reviews.withColumn(
        "words", F.concat(tokenize(F.col("review_headline")), tokenize(F.col("review_body")))
    )


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Rows usable for learning: id, body and date present, rating 1 to 5."""
    return reviews.where(
        F.col("review_id").isNotNull()
        & F.col("review_body").isNotNull()
        & F.col("review_date").isNotNull()
        & F.col("star_rating").between(1, 5)
    )


def fit_rating_model(training: DataFrame, max_iter: int = 60, reg_param: float = 0.01) -> PipelineModel:
    """Fit hashed TF-IDF features and a multinomial logistic regression on ``star_rating``.

    The hashed words are saved once, as fitting reads them several times.
    """
    hashing = HashingTF(inputCol="words", outputCol="tf", numFeatures=HASHED_FEATURES)
    labelled = text_features(training).withColumn("label", (F.col("star_rating") - 1).cast("double"))
    hashed = materialize(hashing.transform(labelled).select("label", "tf"))
    weights = IDF(inputCol="tf", outputCol="features").fit(hashed)
    classifier = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", maxIter=max_iter, regParam=reg_param
    )
    return PipelineModel([hashing, weights, classifier.fit(weights.transform(hashed).select("label", "features"))])


def median_rating(probability) -> F.Column:
    """The star level at which the cumulative predicted probability first reaches one half."""
    p = vector_to_array(probability)
    reached = F.transform(
        F.sequence(F.lit(1), F.size(p)),
        lambda i: F.aggregate(F.slice(p, 1, i), F.lit(0.0), lambda acc, x: acc + x) >= 0.5,
    )
    return F.array_position(reached, True).cast("int")


def predict_ratings(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Predicted star rating (1 to 5) of every review id: the newest delivery of each id is scored.

    The ratings themselves are dropped first, so that they cannot decide which of two deliveries counts.
    """
    newest = latest_versions(reviews.drop("star_rating"))
    scored = model.transform(text_features(newest))
    return scored.select("review_id", median_rating(F.col("probability")).alias("predicted_rating"))


def rating_predictions(reviews: DataFrame, split_date: str = DEFAULT_SPLIT_DATE) -> DataFrame:
    """Train on reviews written before ``split_date`` and predict one rating per review id written since."""
    labelled = labelled_reviews(reviews).repartition("review_id")
    training = labelled.where(F.col("review_date") < F.lit(split_date).cast("date"))
    test = labelled.where(F.col("review_date") >= F.lit(split_date).cast("date"))
    model = fit_rating_model(training)
    return predict_ratings(model, test)
