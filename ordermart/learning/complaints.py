"""Cluster negative review comments into topics and break them down by product category.

The complaint vocabulary holds the words that are significantly more frequent in negative comments, which
replaces a stop word list. A topic is a cluster of comments that use similar complaint words.
"""

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import coalesce_zero, safe_divide
from ordermart.learning.clustering import fit_deterministic_kmeans
from ordermart.operators.frames import skew_safe_join
from ordermart.models.intermediate import CATEGORY
from ordermart.scratch import materialize

NUM_HASH_FEATURES = 2**16
WORDS_PER_TOPIC = 6

# Lift and z-score thresholds for a complaint word's frequency in negative versus non-negative comments.
MIN_WORD_LIFT = 2
MIN_Z_SCORE = 2


def build_complaint_vocabulary(comments: DataFrame) -> DataFrame:
    """Return each `word` overrepresented in negative comments, given the output of `prepare_review_comments`."""
    count_exprs = [
        F.count_if("actual_negative").alias("unhappy"),
        F.expr("count_if(NOT actual_negative) AS content"),
    ]
    negative_total, non_negative_total = (
        max(count, 1) for count in comments.agg(*count_exprs).first()
    )
    word_counts = (
        comments.select(F.explode("words").alias("word"), "actual_negative")
        .groupBy("word")
        .agg(*count_exprs)
    )
    negative_rate = F.col("unhappy") / negative_total
    non_negative_rate = F.col("content") / non_negative_total
    standard_error = F.sqrt(
        negative_rate / negative_total + non_negative_rate / non_negative_total
    )
    significant_words = word_counts.filter(
        (negative_rate >= MIN_WORD_LIFT * non_negative_rate)
        & (negative_rate - non_negative_rate > MIN_Z_SCORE * standard_error)
    )
    return significant_words.select("word")


def _vectorize(rows: DataFrame) -> DataFrame:
    counts = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="words", outputCol="counts"
    ).transform(rows)
    return Normalizer(inputCol="counts", outputCol="features").transform(counts)


def _describe_topics(assignments: DataFrame, comment_count: int) -> DataFrame:
    """Return each topic's `top_words`, ranked by their share of its comments minus their share of all comments."""
    word_counts = (
        assignments.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    topic_sizes = assignments.groupBy("topic").agg(F.count("*").alias("size"))
    excess = (
        F.col("count") / F.col("size")
        - F.sum("count").over(Window.partitionBy("word")) / comment_count
    )
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("excess"), F.desc("count"), "word")
    )
    ranked = (
        word_counts.join(F.broadcast(topic_sizes), "topic")
        .withColumn("excess", excess)
        .withColumn("rank", rank)
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return (
        ranked.filter(F.col("rank") <= WORDS_PER_TOPIC)
        .groupBy("topic")
        .agg(sorted_words.alias("top_words"))
    )


def assign_topics(comments: DataFrame, topics: int) -> DataFrame:
    """Return `order_id`, `topic` and `top_words` for each negative comment. Topic 0 means no complaint words."""
    complaints = comments.filter("actual_negative")
    tokens = complaints.select("review_row_id", F.explode("words").alias("word"))
    tokens = skew_safe_join(
        tokens, build_complaint_vocabulary(comments), "word", "left_semi"
    )
    documents = materialize(
        tokens.groupBy("review_row_id").agg(
            F.sort_array(F.collect_list("word")).alias("words")
        )
    )
    empty_array = F.array().cast("array<string>")
    if not (comment_count := documents.count()):
        return complaints.select(
            "order_id", F.lit(0).alias("topic"), empty_array.alias("top_words")
        )
    model = fit_deterministic_kmeans(
        documents.select("words"), comment_count, _vectorize, topics
    )
    assignments = materialize(
        model.transform(_vectorize(documents)).selectExpr(
            *documents.columns, "prediction + 1 AS topic"
        )
    )
    comment_topics = assignments.drop("words").join(
        F.broadcast(_describe_topics(assignments, comment_count)), "topic"
    )
    return complaints.join(comment_topics, "review_row_id", "left").select(
        "order_id",
        coalesce_zero("topic").alias("topic"),
        F.coalesce("top_words", empty_array).alias("top_words"),
    )


def summarize_complaint_topics(
    comments: DataFrame, items: DataFrame, products: DataFrame, topics: int = 8
) -> DataFrame:
    """Aggregate complaints by topic and product category.

    `topic_share` is `review_count` as a fraction of the category's complaints, and `lift` is that share divided
    by the topic's overall share. A complaint about a multi-category order counts once per category.
    """
    complaints = (
        assign_topics(materialize(comments), topics)
        .groupBy("order_id", "topic", "top_words")
        .count()
    )
    categories = (
        items.join(products, "product_id").select("order_id", CATEGORY).distinct()
    )
    counts = (
        complaints.join(categories, "order_id", "left")
        .groupBy("topic", "top_words", CATEGORY)
        .agg(F.sum("count").alias("review_count"))
    )

    def sum_reviews(*partition_cols: str) -> Column:
        return F.sum("review_count").over(Window.partitionBy(*partition_cols))

    share = safe_divide(F.col("review_count"), sum_reviews(CATEGORY))
    return counts.withColumns(
        {
            "topic_share": share,
            "lift": share / safe_divide(sum_reviews("topic"), sum_reviews()),
        }
    )
