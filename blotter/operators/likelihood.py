"""How likely an incident is to lead to an arrest.

A logistic regression on what is known when an incident is reported. Each
field's value is hashed to its own place in a sparse vector, so there is no
list of values to keep, however many there are, and a value never seen in
training only adds a place whose weight is zero.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.values import iso_weekday, read_flag
from blotter.session import materialize

_TEXTS = ("iucr", "primary_type", "location_description", "beat", "district")
_FEATURES = (*_TEXTS, "domestic", "hour", "weekday", "month")
#: Places of the sparse vector; values that share one share a weight.
PLACES = 1 << 18
#: Weight of the assumption that a value makes no difference, in incidents.
PRIOR_INCIDENTS = 2.0


def arrest_features(timed: DataFrame) -> DataFrame:
    """incident_id, day, arrest and the features of incidents whose arrest text reads as yes or no."""
    def text(name: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit("null")).alias(name)

    return timed.select(
        "incident_id", "day", read_flag("arrest").alias("arrest"), *(text(name) for name in _TEXTS),
        F.coalesce(read_flag("domestic").cast("string"), F.lit("null")).alias("domestic"),
        F.hour("ts").cast("string").alias("hour"), iso_weekday("day").cast("string").alias("weekday"), F.col("month").cast("string").alias("month"),
    ).where("arrest is not null")


def fit_arrest_model(rows: DataFrame, path: str) -> None:
    """Fit a model on rows of ``arrest_features`` and save it at ``path``, where nothing may be yet."""
    labelled = materialize(rows.select(*_FEATURES, F.col("arrest").cast("double").alias("label")))
    n = labelled.count()
    if not n:
        raise ValueError("no incidents to learn from")
    model = Pipeline(stages=[
        FeatureHasher(inputCols=list(_FEATURES), outputCol="features", numFeatures=PLACES),
        LogisticRegression(regParam=PRIOR_INCIDENTS / n, standardization=False, maxIter=100),
    ]).fit(labelled)
    model.save(path)


def score_arrests(rows: DataFrame, path: str) -> DataFrame:
    """incident_id, arrest and its probability by the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(rows)
    return scored.select("incident_id", "arrest", vector_to_array("probability")[1].alias("probability"))
