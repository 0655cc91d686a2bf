"""Delay prediction: learn from earlier flights, score later ones.

Features are what is known before a flight leaves: carrier, origin,
destination, day of week, month and scheduled departure hour. They are
indexed and one-hot encoded (unseen values get their own slot) for an MLlib
logistic regression; the delay in minutes is predicted by conditional
medians. Both train with distributed passes over the data.
Trained pipelines are saved so later runs can score new flights without
retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.cleaning import completed
from contrail.session import work_path
from contrail.sources.tables import read_ontime

# Optimiser steps after which training counts as failed; it takes a few dozen.
MAX_STEPS = 500

# Flights that weigh as much as the next wider group when medians are blended.
PRIOR_FLIGHTS = 2_000.0

SPLIT_DATE = "2008-10-01"
CATEGORICAL = ("unique_carrier", "origin", "dest", "weekday", "month", "hour")
ID_COLUMNS = ("flight_date", "unique_carrier", "flight_num", "origin", "dest", "crs_dep_time")


def model_rows(ontime: DataFrame) -> DataFrame:
    """Completed flights with a real date, their features as text, and both labels."""
    rows = completed(ontime).where(F.col("t_flight_date").isNotNull())
    hour = F.coalesce(F.floor(F.col("t_hhmm") / 100).cast("string"), F.lit("unknown"))
    return rows.select(
        *ID_COLUMNS,
        F.col("t_flight_date").alias("day"),
        (F.weekday("t_flight_date") + 1).cast("string").alias("weekday"),
        F.month("t_flight_date").cast("string").alias("month"),
        hour.alias("hour"),
        F.col("t_arr_del15").alias("arr_del15"),
        F.col("t_arr_delay").alias("arr_delay"),
    )


def _features() -> list:
    indexers = [
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    return [*indexers, encoder, assembler]


def train_late_arrival(train: DataFrame, reg: float = 0.003) -> PipelineModel:
    """Ridge-regularised logistic regression of the late-arrival flag on one-hot features.

    Features are left unstandardised, so the penalty treats every category
    alike; standardising would inflate rare airports and overfit them.
    """
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, standardization=False,
        maxIter=MAX_STEPS, tol=1e-6,
    )
    data = train.where(F.col("arr_del15").isin(0, 1)).withColumn("label", F.col("arr_del15").cast("double"))
    # Each optimiser step is a pass over the data: deal it out evenly and keep
    # it cached for the length of the fit.
    tasks = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = data.repartition(tasks).persist()
    try:
        model = Pipeline(stages=[*_features(), lr]).fit(data)
    finally:
        data.unpersist()
    if model.stages[-1].summary.totalIterations >= MAX_STEPS:
        raise RuntimeError(f"the regression has not converged after {MAX_STEPS} steps")
    return model


class MedianDelayModel:
    """Conditional median arrival delay, blended by weight from narrow to wide groups.

    Absolute error is minimised by the median. The prediction starts from the
    overall median, is drawn towards the carrier's and then towards that of the
    carrier's departure hour, each with the weight of its flights against
    ``prior`` flights, so every group counts as much as it is known. Medians come
    from ``percentile_approx``; the model is a small table, one row per cell.
    """

    def __init__(self, cells: DataFrame, overall: DataFrame):
        self.cells = cells
        self.overall = overall

    @classmethod
    def fit(cls, train: DataFrame, prior: float = PRIOR_FLIGHTS, accuracy: int = 10000):
        rows = train.where(F.col("arr_delay").isNotNull())
        median = F.percentile_approx("arr_delay", 0.5, accuracy).cast("double").alias("median")
        weight = (F.count(F.lit(1)) / (F.count(F.lit(1)) + F.lit(prior))).alias("weight")
        by_cell = rows.groupBy("unique_carrier", "hour").agg(median, weight)
        by_carrier = rows.groupBy("unique_carrier").agg(median, weight).withColumn("hour", F.lit(None).cast("string"))
        return cls(by_cell.unionByName(by_carrier), rows.agg(median))

    def save(self, path: str) -> None:
        self.cells.write.mode("overwrite").parquet(f"{path}/cells")
        self.overall.write.mode("overwrite").parquet(f"{path}/overall")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MedianDelayModel:
        return cls(spark.read.parquet(f"{path}/cells"), spark.read.parquet(f"{path}/overall"))

    def transform(self, rows: DataFrame) -> DataFrame:
        def level(cells: DataFrame, name: str) -> DataFrame:
            return cells.withColumn(name, F.struct("median", "weight")).drop("median", "weight")

        def towards(value, name: str):
            return F.coalesce(value + F.col(f"{name}.weight") * (F.col(f"{name}.median") - value), value)

        cell = level(self.cells.where(F.col("hour").isNotNull()), "_cell")
        carrier = level(self.cells.where(F.col("hour").isNull()).drop("hour"), "_carrier")
        overall = self.overall.select("median").scalar()
        return (
            rows.join(cell, ["unique_carrier", "hour"], "left")
            .join(carrier, ["unique_carrier"], "left")
            .withColumn("prediction", towards(towards(overall, "_carrier"), "_cell"))
            .drop("_cell", "_carrier")
        )


def _split(ontime: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = model_rows(ontime)
    cut = F.lit(SPLIT_DATE).cast("date")
    return rows.where(F.col("day") < cut), rows.where(F.col("day") >= cut)


def predict_late_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on flights before the split date, save the model, score the later flights."""
    train, scored = _split(read_ontime(spark, tables_dir))
    path = work_path(spark, "models", tables_dir, "late_arrival")
    train_late_arrival(train).write().overwrite().save(path)
    model = PipelineModel.load(path)
    out = model.transform(scored.where(F.col("arr_del15").isNotNull()))
    return out.select(
        *ID_COLUMNS, "arr_del15", vector_to_array("probability")[1].alias("p_late")
    )


def predict_arrival_delay_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on flights before the split date, save the model, predict later flights' delays."""
    train, scored = _split(read_ontime(spark, tables_dir))
    path = work_path(spark, "models", tables_dir, "arrival_delay")
    MedianDelayModel.fit(train).save(path)
    model = MedianDelayModel.load(spark, path)
    out = model.transform(scored.where(F.col("arr_delay").isNotNull()))
    return out.select(*ID_COLUMNS, "arr_delay", F.col("prediction").alias("predicted_delay"))
