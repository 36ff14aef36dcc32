"""Predictive jobs: breakdown risk per machine-day and next-day tonnage forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orewatch.functions import day_of, present, reason_key
from orewatch.operators import kpis, quality
from orewatch.session import written

RISK_FEATURES = ["readings", "utilization_pct", "avg_tph", "avg_kw", "sd_kw", "avg_temp", "max_temp",
                 "avg_pressure", "out_of_range", "stoppages_today"]


def machine_day_features(telemetry: DataFrame, downtime: DataFrame) -> DataFrame:
    """Per machine-day features from that day's readings and stoppages."""
    m = kpis.reading_measures(telemetry)
    g = m.groupBy("day", "equipment_id").agg(
        F.count(F.lit(1)).cast("double").alias("readings"),
        (F.count_if("running") * 100.0 / F.count(F.lit(1))).alias("utilization_pct"),
        F.avg("tph").alias("avg_tph"), F.avg("kw").alias("avg_kw"), F.stddev_samp("kw").alias("sd_kw"),
        F.avg(present("temperature_c")).alias("avg_temp"), F.max(present("temperature_c")).alias("max_temp"),
        F.avg(present("pressure_kpa")).alias("avg_pressure"),
        F.sum(quality.broken_rules(m)).cast("double").alias("out_of_range"),
    )
    stops = downtime.where(F.col("equipment_id").isNotNull()).groupBy(
        day_of("start_ts").alias("day"), "equipment_id").agg(F.count(F.lit(1)).cast("double").alias("stoppages_today"))
    return g.join(stops, ["day", "equipment_id"], "left")


def breakdown_labels(downtime: DataFrame, failure_reason: str = "breakdown") -> DataFrame:
    """(day, equipment_id) pairs with a breakdown starting in the 24 hours after the day ends."""
    b = downtime.where(F.col("equipment_id").isNotNull() & (reason_key("reason") == failure_reason))
    return b.select(F.date_sub(day_of("start_ts"), 1).alias("day"), "equipment_id").distinct().withColumn(
        "label", F.lit(1.0))


def breakdown_risk(telemetry: DataFrame, downtime: DataFrame, train_fraction: float = 0.7,
                   reg_param: float = 0.01) -> DataFrame:
    """Train a logistic model of next-day breakdown risk and score every machine-day.

    Days are split in time: the first ``train_fraction`` of the calendar span
    trains the model, later days are held out.  Positive days are weighted up
    by the class ratio, so ``risk_score`` ranks machine-days and is not a calibrated probability.
    The last day has no label, as its next day is unknown.  Features are standardized; missing values are 0 with
    a missing-indicator per feature.  Training runs on Spark ML, distributed
    over the machine-day rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = machine_day_features(telemetry, downtime).join(breakdown_labels(downtime), ["day", "equipment_id"], "left")
    feats = written(feats, "machine-days")
    filled = []
    for c in RISK_FEATURES:
        feats = feats.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        filled += [c, f"{c}_missing"]
    span = feats.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span["lo"] is None:
        return feats.select("day", "equipment_id", "label", F.lit(None).cast("double").alias("risk_score"),
                            F.lit(None).cast("string").alias("split"))
    # What follows the last day isn't known yet, so it has no label.
    feats = feats.withColumn("label", F.when(F.col("day") < F.lit(span["hi"]), F.coalesce("label", F.lit(0.0))))
    cut = F.date_add(F.lit(span["lo"]), int(((span["hi"] - span["lo"]).days + 1) * train_fraction))
    feats = feats.withColumn("split", F.when(F.col("day") < cut, "train").otherwise("test"))
    counts = feats.where(F.col("split") == "train").agg(
        F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos, n = float(counts["pos"] or 0.0), float(counts["n"] or 0.0)
    weight = (n - pos) / pos if pos > 0 else 1.0
    feats = feats.withColumn("weight", F.when(F.col("label") > 0, F.lit(weight)).otherwise(F.lit(1.0)))
    estimator = Pipeline(stages=[
        VectorAssembler(inputCols=filled, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg_param,
                           maxIter=100),
    ])
    train = feats.where(F.col("split") == "train")
    if pos == 0 or pos == n:
        return feats.select("day", "equipment_id", "label", F.lit(pos / n if n else None).cast("double")
                            .alias("risk_score"), "split")
    model = estimator.fit(train)
    scored = model.transform(feats)
    return scored.select("day", "equipment_id", "label", vector_to_array("probability")[1].alias("risk_score"),
                         "split")


def tonnage_forecast(summary: DataFrame, history_days: int = 7) -> DataFrame:
    """Per machine and day, a forecast of the next day's tonnage from the trailing ``history_days``.

    A least-squares trend line over the machine's daily tonnes in the last
    ``history_days`` calendar days (days without throughput readings are skipped) is
    extended one day ahead; with a single day of history the forecast is that
    day's tonnage.  The window runs over one row per machine-day.
    """
    s = summary.where("total_tons IS NOT NULL").select("day", "equipment_id", F.col("total_tons").alias("tons"))
    s = s.withColumn("_d", F.unix_date("day").cast("double"))
    w = Window.partitionBy("equipment_id").orderBy(F.unix_date("day")).rangeBetween(-(history_days - 1), 0)
    stats = s.select(
        "day", "equipment_id", "tons",
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg(F.col("_d")).over(w).alias("_mx"),
        F.avg("tons").over(w).alias("_my"),
        F.var_pop(F.col("_d")).over(w).alias("_vx"),
        F.covar_pop(F.col("_d"), F.col("tons")).over(w).alias("_cxy"),
        F.col("_d"),
    )
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx")).otherwise(F.lit(0.0))
    forecast = F.col("_my") + slope * (F.col("_d") + 1 - F.col("_mx"))
    out = stats.select("equipment_id", "day", F.date_add("day", 1).alias("forecast_day"),
                       F.col("n").alias("history_days"), F.greatest(forecast, F.lit(0.0)).alias("forecast_tons"))
    actual = s.select("equipment_id", F.col("day").alias("forecast_day"), F.col("tons").alias("actual_tons"))
    return out.join(actual, ["equipment_id", "forecast_day"], "left").select(
        "equipment_id", "day", "forecast_day", "history_days", "forecast_tons", "actual_tons",
        (F.col("forecast_tons") - F.col("actual_tons")).alias("error_tons"))
