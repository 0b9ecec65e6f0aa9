"""Model preparation and linear regression on Spark ML.

Transformers are fitted on the whole input with distributed statistics
(label counts, column moments, a 5x5 covariance); only the small fitted
models reach the driver. Vectors are exposed as arrays of doubles so the
results can be stored and compared anywhere.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.windows import consecutive_index


def label_index_table(df: DataFrame, col: str, out: str = "index") -> DataFrame:
    """Labels numbered 0, 1, 2... by falling frequency, ties in binary text order.

    The same numbering as ``StringIndexer(stringOrderType='frequencyDesc')``,
    as a table with the counts. The numbering is spread over tasks
    (``consecutive_index``), so it holds for any number of distinct labels.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("_neg_n", -F.col("n"))
    numbered = consecutive_index(ranked, ["_neg_n", col], "_pos")
    return numbered.select(col, "n", (F.col("_pos") - 1).cast("double").alias(out))


def feature_pipeline(numeric_cols: list[str], vector_col: str = "features",
                     scaled_col: str = "features_normal", component_col: str = "pca_vector") -> Pipeline:
    """Assemble a vector, scale it by its deviation, project on one component."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=numeric_cols, outputCol=vector_col,
                        handleInvalid="error"),
        StandardScaler(inputCol=vector_col, outputCol=scaled_col, withMean=False, withStd=True),
        PCA(k=1, inputCol=scaled_col, outputCol=component_col),
    ])


def component_sign(model: PipelineModel) -> float:
    """+1 or -1 so the first component's largest-magnitude loading is positive."""
    loadings = model.stages[-1].pc.toArray()[:, 0]
    biggest = max(range(len(loadings)), key=lambda i: abs(loadings[i]))
    return 1.0 if loadings[biggest] >= 0 else -1.0


def as_array(col: str) -> F.Column:
    return vector_to_array(F.col(col), "float64")


def fit_linear(train: DataFrame, features: str, label: str) -> LinearRegressionModel:
    """Ordinary least squares with an intercept, no regularisation (normal equations)."""
    return LinearRegression(featuresCol=features, labelCol=label, predictionCol="prediction",
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                            solver="normal").fit(train)


def regression_scores(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: rows, r2 = 1 - SSE/SST (around the rows' own mean) and rmse, in one pass."""
    y = F.col(label).cast("double")
    err = y - F.col(prediction)
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                       F.var_pop(y).alias("var_y"))
    return stats.select(
        "n",
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var_y") * F.col("n"))).alias("r2"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))
