"""Forecasts of bikes and groups of stations with a like day, with Spark's own learners."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import saved

STATION = ["contract_name", "number"]
#: Marks back from now whose bikes are compared with the present ones.
LAGS = (1, 2, 3, 6, 9, 12, 18)
SEEDS = range(1, 21)


def bike_forecasts(timeline: DataFrame, learn_before: dt.datetime, ahead: int = 6) -> DataFrame:
    """Bikes at each station ``ahead`` marks later, for every mark from ``learn_before`` on.

    ``timeline`` is that of ``availability.availability_timeline``. A linear
    model learns the change in bikes from the recent changes and from the
    station's mean level, all of it known before ``learn_before``. Without
    anything to learn from, the forecast is the present number of bikes.
    Marks without known bikes, or with no mark ``ahead``, give no row.
    """
    order = Window.partitionBy(*STATION).orderBy("mark")
    bikes = F.col("available_bikes")
    early = F.col("mark") < F.lit(learn_before)

    def change_since(back: int):
        then = F.last(bikes, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -back))
        return (bikes - F.coalesce(then, bikes)).alias(f"since_{back}")

    usual = F.avg(F.when(early, bikes)).over(Window.partitionBy(*STATION))
    known = timeline.select(
        F.col("mark").alias("made_at"), *STATION, bikes.alias("bikes_now"), F.lead(bikes, ahead).over(order).alias("actual_bikes"),
        F.lead("mark", ahead).over(order).alias("_until"), *[change_since(back) for back in LAGS],
        (F.coalesce(usual, bikes) - bikes).alias("to_usual"),
    ).where("bikes_now is not null and _until is not null")
    inputs = ["bikes_now", "to_usual", *[f"since_{back}" for back in LAGS]]
    rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(saved(known, "forecast-inputs"))

    past = rows.where((F.col("_until") < F.lit(learn_before)) & F.col("actual_bikes").isNotNull()).withColumn(
        "change", (F.col("actual_bikes") - F.col("bikes_now")).cast("double"))
    asked = rows.where(F.col("made_at") >= F.lit(learn_before))
    if past.isEmpty():
        asked = asked.withColumn("prediction", F.lit(0.0))
    else:
        asked = LinearRegression(labelCol="change", regParam=0.01, solver="normal").fit(past).transform(asked)
    # Sums of fractions differ in their last digits from run to run; rounding hides that.
    expected = F.round(F.greatest(F.col("bikes_now") + F.col("prediction"), F.lit(0.0)), 3)
    return asked.select("made_at", *STATION, "bikes_now", "actual_bikes", expected.alias("predicted_bikes"))


def profile_clusters(facts: DataFrame, clusters: int = 4) -> DataFrame:
    """Group stations by how full they are in each hour of one day.

    ``facts`` are the day's rows of ``rollup.hourly_rollup``. A profile is the
    share of docks with a bike in each of the 24 hours; a station that lacks
    one has no profile, and a null ``cluster`` and ``distance``. ``distance``
    is that from a profile to the mean of its cluster. Fewer distinct profiles
    than ``clusters`` form a cluster each.
    """
    share = F.when(F.col("bike_stands") > 0, F.col("mean_available_bikes") / F.col("bike_stands"))
    hours = F.array_sort(F.collect_list(F.when(share.isNotNull(), F.struct("hour", share.alias("share")))))
    stations = saved(facts.groupBy(*STATION).agg(hours.alias("_hours")).select(
        *STATION, F.when(F.size("_hours") == 24, F.col("_hours.share")).alias("profile")), "station-profiles")
    complete = stations.where("profile is not null").withColumn("features", array_to_vector("profile"))

    kinds = complete.select("profile").distinct().limit(clusters + 1).collect()
    if len(kinds) <= clusters:
        cluster = F.lit(None).cast("int")
        for number, kind in enumerate(sorted(k.profile for k in kinds)):
            cluster = F.when(F.col("profile") == F.array(*map(F.lit, kind)), number).otherwise(cluster)
        grouped = complete.withColumn("cluster", cluster)
    else:
        for seed in SEEDS:
            model = KMeans(k=clusters, seed=seed, tol=1e-9, maxIter=500, predictionCol="cluster").fit(complete)
            if len(model.summary.clusterSizes) == clusters and min(model.summary.clusterSizes) > 0:
                break
        else:
            raise RuntimeError(f"no start gave {clusters} clusters with a station in each")
        grouped = model.transform(complete)

    means = grouped.groupBy("cluster").agg(vector_to_array(Summarizer.mean(F.col("features"))).alias("_mean"))
    squares = F.zip_with("profile", "_mean", lambda a, b: (a - b) * (a - b))
    placed = grouped.join(means, "cluster").select(
        *STATION, "cluster", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, s: total + s)).alias("distance"))
    return placed.unionByName(stations.where("profile is null").select(*STATION), allowMissingColumns=True)
