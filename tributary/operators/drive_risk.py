"""Which drives are likely to fail soon, learned from how earlier drives fared."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.drives import SMART_COLUMNS

#: Days ahead for which a failure is predicted.
AHEAD = 30
#: Days between the days on which training looks at the drives, and how many such days there are.
_STEP, _LOOKS = 10, 4
_FEATURES = [name for column in SMART_COLUMNS for name in (f"{column}_size", f"{column}_missing")]


def days_after(day: str, days: int) -> str:
    return (date.fromisoformat(day) + timedelta(days)).isoformat()


def drive_states(days: DataFrame, looks: Sequence[str]) -> DataFrame:
    """Drives not failed so far on each of the days ``looks``, with their SMART values and whether they failed in the 30 days after.

    Repeated rows count once. A value that is null or no number counts as missing.
    """
    value = lambda name: F.when(F.col(name).rlike(r"\A[0-9]+\z"), F.col(name)).cast("double")
    features = [part for name in SMART_COLUMNS for part in (F.log1p(F.coalesce(value(name), F.lit(0.0))).alias(f"{name}_size"),
                                                            value(name).isNull().cast("double").alias(f"{name}_missing"))]
    seen = [F.max(F.when(F.col("date") == day, F.struct(F.lit(day).alias("day"), F.lit(days_after(day, AHEAD)).alias("until"), *features))) for day in looks]
    drives = (days.where(F.col("date").isin(*looks) | (F.col("failure") == "1")).groupBy("serial_number")
              .agg(F.min(F.when(F.col("failure") == "1", F.col("date"))).alias("failed_on"), F.array(*seen).alias("seen")))
    return (drives.select("serial_number", "failed_on", F.explode("seen").alias("at")).where(F.col("at").isNotNull())
            .where(F.col("failed_on").isNull() | (F.col("failed_on") > F.col("at.day")))
            .select("serial_number", F.coalesce(F.col("failed_on") <= F.col("at.until"), F.lit(False)).cast("double").alias("failed"), "at.*"))


def train(days: DataFrame, as_of: str) -> PipelineModel:
    """Fit the risk to what was known on ``as_of``: drives 30 days before it and earlier, and which of them had failed by then."""
    looks = [days_after(as_of, -AHEAD - _STEP * k) for k in range(_LOOKS)]
    known = drive_states(days.where(F.col("date") <= as_of), looks)
    if known.isEmpty():
        raise ValueError(f"no drives were seen {AHEAD} days before {as_of}, so there is nothing to learn from")
    learner = LogisticRegression(labelCol="failed", regParam=0.001, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), learner]).fit(known)


def score(model: PipelineModel, days: DataFrame, as_of: str) -> DataFrame:
    """The risk, from 0 to 1, that each drive seen on ``as_of`` and not failed so far fails in the 30 days after."""
    drives = model.transform(drive_states(days.where(F.col("date") <= as_of), [as_of]))
    return drives.select("serial_number", vector_to_array("probability")[1].alias("risk"))


def quality(model: PipelineModel, days: DataFrame, day: str) -> DataFrame:
    """How the risks given on ``day`` compare with the failures of the 30 days after.

    ``squared_error`` is the mean squared difference, ``base_error`` that of the
    failed share given to every drive, and ``auc`` the chance that a failed drive has the higher risk.
    """
    scored = model.transform(drive_states(days.where(F.col("date") <= days_after(day, AHEAD)), [day]))
    auc = BinaryClassificationEvaluator(labelCol="failed").evaluate(scored)
    share = F.avg("failed")
    return scored.agg(F.count("*").alias("drives"), F.sum("failed").cast("long").alias("failures"),
                      F.avg(F.pow(vector_to_array("probability")[1] - F.col("failed"), 2)).alias("squared_error"),
                      (share * (1 - share)).alias("base_error")).select(F.lit(day).alias("day"), "*", F.lit(auc).alias("auc"))
