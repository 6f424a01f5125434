"""Controversy classifier: logistic regression on a comment's own fields.

Score matters non-monotonically (comments near zero are the controversial ones),
so score enters as a few bucket indicators next to the log body length, reply
flag, edited flag and hour of day.  Training and scoring are Spark ML stages, so
both run distributed over the labelled rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.functions.common import utc_hour

FEATURES = ("s_low", "s_zero", "s_mid", "s_high", "log_len", "is_reply", "was_edited",
            "hour_sin", "hour_cos", "score_missing")


def comment_features(comments: DataFrame) -> DataFrame:
    """seq, label (controversiality) and the numeric feature columns."""
    s = F.col("score")
    hour = F.coalesce(utc_hour(), F.lit(0)).cast("double") * F.lit(6.283185307179586 / 24)
    return comments.select(
        "seq", F.col("controversiality").cast("double").alias("label"),
        F.coalesce((s <= -5).cast("double"), F.lit(0.0)).alias("s_low"),
        F.coalesce(((s > -5) & (s <= 2)).cast("double"), F.lit(0.0)).alias("s_zero"),
        F.coalesce(((s > 2) & (s <= 5)).cast("double"), F.lit(0.0)).alias("s_mid"),
        F.coalesce((s > 5).cast("double"), F.lit(0.0)).alias("s_high"),
        F.log1p(F.coalesce(F.length("body"), F.lit(0))).alias("log_len"),
        F.coalesce(F.col("parent_id").startswith("t1_").cast("double"), F.lit(0.0)).alias("is_reply"),
        F.coalesce((F.col("edited") != 0).cast("double"), F.lit(0.0)).alias("was_edited"),
        F.sin(hour).alias("hour_sin"), F.cos(hour).alias("hour_cos"),
        s.isNull().cast("double").alias("score_missing"))


def controversy_classifier(comments: DataFrame) -> DataFrame:
    """seq, p_controversial for held-out comments (seq divisible by 10).

    Labelled rows are those with controversiality 0 or 1; the held-out rows'
    labels are never read by the model.
    """
    labelled = comment_features(comments.where(F.col("controversiality").isin(0, 1)))
    train = labelled.where(F.col("seq") % 10 != 0)
    test = labelled.where(F.col("seq") % 10 == 0).drop("label")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(maxIter=50, regParam=1e-4, featuresCol="features", labelCol="label"),
    ]).fit(train)
    return model.transform(test).select(
        "seq", vector_to_array("probability")[1].alias("p_controversial"))
