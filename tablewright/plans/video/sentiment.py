"""Sentiment of comments, learnt from the labelled ones."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.hashing import in_holdout
from tablewright.session import job_output
from tablewright.sources.files import write_parquet
from tablewright.sources.tables import Tables

log = logging.getLogger(__name__)

LABELS = (0.0, 1.0, 2.0)  # negative, neutral, positive
NEUTRAL = 1


def sentiment_pipeline(features: int = 1 << 13, penalty: float = 0.02) -> Pipeline:
    """Hashed words of ``comment`` and a regularised logistic regression of ``sentiment``.

    The model's size depends on ``features`` alone, not on the vocabulary. Words
    are not rescaled, so the penalty holds rare ones back: where the text says
    nothing about the sentiment, the commonest one is predicted.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="comment", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="counts", labelCol="sentiment", predictionCol="label",
                           regParam=penalty, standardization=False, maxIter=15),
    ])


def label_comment_sentiment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A sentiment (0, 1 or 2) for every comment, unlabelled ones included.

    About a fifth of the comments, chosen by a hash of their text, is held out
    from learning, so equal texts stay on one side. ``<out>/accuracy`` gets the
    share of held-out labelled comments predicted right, beside the share of
    their commonest sentiment. Without a labelled comment to learn from, all
    are neutral.
    """
    path = out or job_output(spark, folder, "video", "comment_sentiment")
    comments = (Tables(spark, folder).video_comments.where("comment IS NOT NULL")
                .select("row_index", "comment", "sentiment", in_holdout("comment").alias("held_out")))
    labelled = F.coalesce(F.col("sentiment").isin(*LABELS), F.lit(False))
    known = comments.where(labelled & ~F.col("held_out"))
    if known.isEmpty():
        predicted = comments.withColumn("predicted", F.lit(NEUTRAL))
    else:
        predicted = (sentiment_pipeline().fit(known).transform(comments)
                     .withColumn("predicted", F.col("label").cast("int")))
    write_parquet(predicted.select("row_index", "held_out", "predicted", "sentiment"), f"{path}/labels")
    written = spark.read.parquet(f"{path}/labels")
    tested = written.where(labelled & F.col("held_out"))
    per_label = tested.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sentiment") == F.col("predicted")).alias("right"))
    accuracy = per_label.agg(F.sum("n").alias("comments"), (F.sum("right") / F.sum("n")).alias("accuracy"),
                             (F.max("n") / F.sum("n")).alias("commonest_share"))
    write_parquet(accuracy, f"{path}/accuracy")
    log.info("held-out sentiment: %s", spark.read.parquet(f"{path}/accuracy").first())
    return written.select("row_index", "held_out", "predicted")
