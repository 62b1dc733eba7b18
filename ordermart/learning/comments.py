"""Detect negative review comments with a language-agnostic bag-of-words classifier."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import words
from ordermart.learning.training import fit, positive_probability

COMMENT_MODEL = "negative_comment_model"


def prepare_review_comments(reviews: DataFrame) -> DataFrame:
    """Tokenize and label the raw reviews that have a message.

    `words` holds the distinct tokens of the title and message. `actual_negative` is true for scores 1 and 2,
    false for 3 to 5, and null otherwise.
    """
    text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    return reviews.filter("trim(review_comment_message) != ''").select(
        "review_row_id",
        "review_id",
        "order_id",
        F.to_date("review_creation_date").alias("created_on"),
        F.array_distinct(words(text)).alias("words"),
        F.expr(
            "IF(review_score BETWEEN 1 AND 5, review_score <= 2, NULL) AS actual_negative"
        ),
    )


def train_comment_model(comments: DataFrame, cutoff: date) -> PipelineModel:
    """Train a logistic regression on the labelled comments created before `cutoff`.

    Feature hashing lets every word contribute, with no vocabulary limit.
    """
    stages = [
        SQLTransformer(
            statement="SELECT *, coalesce(words, array()) AS terms FROM __THIS__"
        ),
        HashingTF(inputCol="terms", outputCol="features"),
        LogisticRegression(
            weightCol="weight", regParam=0.002, standardization=False, maxIter=20
        ),
    ]
    examples = comments.filter(F.col("created_on") < cutoff).selectExpr(
        "words", "double(actual_negative) AS label"
    )
    return fit(stages, examples)


def score_comments(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Return each comment's `negative_probability` and its label, if any."""
    probability = positive_probability().alias("negative_probability")
    return model.transform(comments).select(
        "review_row_id", probability, "actual_negative"
    )
