"""Models over the fact table: fuel-mix clusters and next-day forecasts.

Both run on Spark ML.  Features are built with DataFrame aggregates and
windows (one row per respondent-year, or per series-day), so training data
is already small next to the facts; the models never see raw rows.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.analytics import complete_rows

SERIES = ["respondent_code", "fuel_type_code", "timezone"]


def annual_fuel_mix(facts: DataFrame) -> DataFrame:
    """One row per (year, respondent) with each fuel's share of its generation
    (fuels absent that year count 0; storage can make a share negative)."""
    sums = (complete_rows(facts).groupBy(F.year("period").alias("year"), "respondent_code",
                                         "fuel_type_code")
            .agg(F.sum("amount_generated").alias("amount")))
    total = F.sum("amount").over(Window.partitionBy("year", "respondent_code"))
    shares = sums.withColumn("share", F.when(total != 0, F.col("amount") / total).otherwise(0.0))
    return shares.groupBy("year", "respondent_code").pivot("fuel_type_code").agg(
        F.first("share")).fillna(0.0)


def fuel_mix_clusters(facts: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 100) -> DataFrame:
    """Cluster respondent-years by fuel-mix shares with k-means, iterated until
    the centres move less than the tolerance (assignments settle).

    Columns: year, respondent_code, cluster, distance (to its centre),
    shares (fuel -> share), centre (fuel -> centre share).
    """
    mix = annual_fuel_mix(facts)
    fuels = [c for c in mix.columns if c not in ("year", "respondent_code")]
    rows = mix.count()
    if not fuels or rows == 0:
        return mix.select("year", "respondent_code").withColumn("cluster", F.lit(0)) \
            .withColumn("distance", F.lit(0.0)).withColumn(
                "shares", F.create_map().cast("map<string,double>")).withColumn(
                "centre", F.create_map().cast("map<string,double>"))
    vec = VectorAssembler(inputCols=fuels, outputCol="features").transform(mix)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9,
                   featuresCol="features", predictionCol="cluster").fit(vec)
    centres = model.clusterCenters()
    centre_rows = [(i, {f: float(c[j]) for j, f in enumerate(fuels)}) for i, c in enumerate(centres)]
    centre_df = vec.sparkSession.createDataFrame(centre_rows, "cluster int, centre map<string,double>")
    scored = model.transform(vec).withColumn("_x", vector_to_array("features"))
    shares = F.map_from_arrays(F.array(*[F.lit(f) for f in fuels]), F.col("_x"))
    out = scored.select("year", "respondent_code", F.col("cluster").cast("int"),
                        shares.alias("shares")).join(F.broadcast(centre_df), "cluster")
    dist = F.sqrt(F.aggregate(F.map_keys("shares"), F.lit(0.0),
                              lambda acc, f: acc + F.pow(F.col("shares")[f] - F.col("centre")[f], 2)))
    return out.select("year", "respondent_code", "cluster", dist.alias("distance"), "shares", "centre")


def daily_series(facts: DataFrame) -> DataFrame:
    """Sum per series-day over copies (series: respondent, fuel, time zone)."""
    rows = complete_rows(facts).where(F.col("timezone").isNotNull())
    return rows.groupBy(*SERIES, "period").agg(F.sum("amount_generated").alias("y"))


_FEATURES = ["r_last", "r_mean7", "r_week_ago"]


def _features(days: DataFrame) -> DataFrame:
    """Each series-day with lags from its own past (present days only).

    Lags are ratios to the series' level, the mean size of its last 28 days, so
    one model serves series of any size and sign.  A series silent for longer
    has its last value as level and lags.
    """
    d = days.withColumn("_day", F.unix_date("period"))
    w = Window.partitionBy(*SERIES).orderBy("_day")

    def mean(value, a: int, b: int):
        return F.avg(value).over(w.rangeBetween(-a, -b))

    last = F.lag("y").over(w)
    lagged = d.select(
        *SERIES, "period", "y", last.alias("last"),
        (F.coalesce(mean(F.abs("y"), 28, 1), F.abs(last)) + 1).alias("level"),
        F.coalesce(mean("y", 7, 1), last).alias("mean7"),
        F.coalesce(mean("y", 7, 7), last).alias("week_ago"))
    return lagged.where(F.col("last").isNotNull()).withColumns(
        {f"r_{c}": F.col(c) / F.col("level") for c in ("last", "mean7", "week_ago", "y")})


def fit_forecaster(facts: DataFrame):
    """A linear model of the next day's value from its lags.

    It learns from every day with a past; the Huber loss keeps glitches from
    dominating it.
    """
    train = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(_features(daily_series(facts)))
    return LinearRegression(featuresCol="features", labelCol="r_y", loss="huber", regParam=1e-4,
                            maxIter=100).fit(train)


def next_day_forecast(facts: DataFrame, model=None) -> DataFrame:
    """Forecast of the day after each series' last day.

    Columns: respondent_code, fuel_type_code, timezone, last_period,
    last_amount, forecast_period, forecast (rounded to a whole MWh).
    """
    model = model or fit_forecaster(facts)
    days = daily_series(facts)
    last = days.groupBy(*SERIES).agg(F.max("period").alias("last_period"))
    origin = last.select(*SERIES, F.date_add("last_period", 1).alias("period"),
                         F.lit(None).cast("bigint").alias("y"))
    feats = _features(days.unionByName(origin)).join(
        origin.select(*SERIES, "period"), [*SERIES, "period"], "left_semi")
    scored = model.transform(VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(feats))
    return scored.join(last, SERIES).select(
        *SERIES, "last_period", F.col("last").alias("last_amount"), F.col("period").alias("forecast_period"),
        F.round(F.col("prediction") * F.col("level")).cast("bigint").alias("forecast"))


def forecast_backtest(facts: DataFrame, holdout_days: int = 28) -> DataFrame:
    """Forecasts of the latest days, by a model that has seen none of them, next to the last known value.

    Inputs of a forecast are days before its own only.  Without any earlier day to learn from, the
    forecast is the last known value.
    """
    days = daily_series(facts)
    last = days.agg(F.max("period")).first()[0]
    first = F.date_sub(F.lit(last).cast("date"), holdout_days - 1)
    rows = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(_features(days).where(F.col("period") >= first))
    before = facts.where(F.col("period") < first)
    if _features(daily_series(before)).isEmpty():
        scored, forecast = rows, F.col("last").cast("double")
    else:
        scored, forecast = fit_forecaster(before).transform(rows), F.col("prediction") * F.col("level")
    return scored.select(*SERIES, "period", F.col("y").alias("actual"), F.col("last").alias("naive"), forecast.alias("forecast"))
