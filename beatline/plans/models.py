"""Learned and forecast outputs: arrest-outcome model and monthly count forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions import parse_int
from beatline.plans._inputs import all_incidents, occurred_on, table

FEATURES = ("crime_code", "premise", "area_code", "hour_code", "weapon")

#: Stands for null among the inputs, where all other values start with an equals sign.
MISSING = "none"

#: Incidents from this year on are held out when the model is evaluated.
HELD_OUT_FROM = 2022


def arrest_features(incidents: DataFrame, arrests: DataFrame) -> DataFrame:
    """Per incident row: its report number, area, occurrence year, whether an arrest followed, and the model's inputs.

    An arrest followed if the arrest register has the report number. Each input
    is text in which null differs from every value.
    """
    def text(c):
        return F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(MISSING))

    register = arrests.where(F.col("dr_no").isNotNull()).select(F.col("dr_no").alias("incident_id"), F.lit(True).alias("arrested")).distinct()
    rows = incidents.select(
        F.col("dr_no").alias("incident_id"), "area", F.year(occurred_on()).alias("year"),
        text(F.col("crm_cd")).alias("crime_code"), text(F.col("premis_cd")).alias("premise"),
        text(F.col("area")).alias("area_code"), text(F.floor(parse_int("time_occ") / 100)).alias("hour_code"),
        text(F.col("weapon_used_cd")).alias("weapon"))
    return rows.join(register, "incident_id", "left").withColumn("arrested", F.coalesce("arrested", F.lit(False)))


def arrest_pipeline(reg_param: float = 0.0003, max_iter: int = 50) -> Pipeline:
    """One-hot encoded inputs into a regularised logistic regression over weighted rows.

    Values not seen in training share an extra category.
    """
    indexed, encoded = [f"{c}_ix" for c in FEATURES], [f"{c}_oh" for c in FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(FEATURES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg_param, maxIter=max_iter)])


def fit_arrest_model(rows: DataFrame, **options) -> PipelineModel:
    """Learns from rows of ``arrest_features``; rows that agree in all inputs are one weighted row.

    Half a row with and half a row without an arrest keep every chance between 0 and 1.
    """
    label = F.col("arrested").cast("double").alias("label")
    seen = rows.groupBy(*FEATURES, label).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    prior = rows.sparkSession.range(2).select(*(F.lit(MISSING).alias(c) for c in FEATURES), F.col("id").cast("double").alias("label"),
                                              F.lit(0.5).alias("weight"))
    return arrest_pipeline(**options).fit(seen.union(prior))


def score_arrests(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` of ``arrest_features`` with their ``arrest_probability``."""
    return model.transform(rows).select(*rows.columns, vector_to_array("probability")[1].alias("arrest_probability"))


def arrest_outcome_model(incidents: DataFrame, arrests: DataFrame) -> DataFrame:
    """Learn from every incident row, then score every row with the chance that an arrest follows."""
    rows = arrest_features(incidents, arrests)
    return score_arrests(fit_arrest_model(rows), rows).select("incident_id", "arrested", "arrest_probability")


def ranking_quality(scored: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """(group, auc): the share of pairs of a true and a false row in which the true one has the higher score, ties half.

    Rows are counted per score first; the running total of these counts gives
    each score's rank. Null without pairs.
    """
    counts = scored.groupBy(group, score).agg(F.count_if(label).alias("true"), F.count_if(~F.col(label)).alias("false"))
    below = F.sum("false").over(Window.partitionBy(group).orderBy(score)) - F.col("false")
    wins = F.sum(F.col("true") * (F.col("below") + F.col("false") / 2))
    pairs = F.sum("true").cast("double") * F.sum("false")
    return counts.withColumn("below", below).groupBy(group).agg(F.when(pairs > 0, wins / pairs).alias("auc"))


def arrest_outcome_model_evaluation(incidents: DataFrame, arrests: DataFrame, held_out_from: int = HELD_OUT_FROM) -> DataFrame:
    """Per area, how well a model of the earlier years foretells arrests of the later ones.

    ``base_log_loss`` is that of giving every incident the earlier years' share of arrests.
    """
    rows = arrest_features(incidents, arrests)
    earlier, later = rows.where(F.col("year") < held_out_from), rows.where(F.col("year") >= held_out_from)
    scored = score_arrests(fit_arrest_model(earlier), later)
    share = earlier.agg(F.avg(F.col("arrested").cast("double"))).scalar()
    actual = F.when(F.col("arrested"), F.col("arrest_probability")).otherwise(1 - F.col("arrest_probability"))
    losses = scored.groupBy("area").agg(F.count(F.lit(1)).alias("incident_count"), F.count_if("arrested").alias("arrest_count"),
                                        F.avg(-F.ln(actual)).alias("log_loss"))
    arrested = F.col("arrest_count") / F.col("incident_count")
    base = F.when((share > 0) & (share < 1), -arrested * F.ln(share) - (1 - arrested) * F.ln(1 - share))
    auc = ranking_quality(scored, "area", "arrest_probability", "arrested").withColumnRenamed("area", "__area")
    return losses.join(auc, F.col("area").eqNullSafe(F.col("__area"))).select(
        "area", "incident_count", "arrest_count", "auc", "log_loss", base.alias("base_log_loss"))


def forecast_monthly_counts(incidents: DataFrame, horizon: int = 6) -> DataFrame:
    """Next ``horizon`` months per area: least-squares trend plus a month-of-year effect.

    All fitting is grouped aggregation: per area the trend's slope and
    intercept come from sums of x, y, xy and x^2 over the monthly series
    (months without rows count as 0 between the area's first and last month),
    the seasonal effect is the mean residual per calendar month, and the
    approximate 95% bounds use the standard deviation of what remains.
    """
    d = occurred_on()
    monthly = (incidents.where(F.col("area").isNotNull()).withColumn("__d", d).where(F.col("__d").isNotNull())
               .groupBy("area", (F.year("__d") * 12 + F.month("__d") - 1).alias("m"))
               .agg(F.count(F.lit(1)).cast("double").alias("y")))
    span = monthly.groupBy("area").agg(F.min("m").alias("m0"), F.max("m").alias("m1"))
    grid = span.select("area", "m1", F.explode(F.sequence("m0", "m1")).alias("m"))
    series = grid.join(monthly, ["area", "m"], "left").withColumn("y", F.coalesce("y", F.lit(0.0)))
    fit = series.groupBy("area").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("m").cast("double").alias("sx"),
        F.sum("y").alias("sy"), F.sum(F.col("m") * F.col("y")).alias("sxy"),
        F.sum(F.col("m").cast("double") * F.col("m")).alias("sxx"), F.max("m1").alias("last"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    trend = series.join(fit.select("area", "slope", "intercept"), "area").withColumn(
        "r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("m")))
    season = trend.groupBy("area", (F.col("m") % 12).alias("moy")).agg(F.avg("r").alias("season"))
    keyed = season.select(F.col("area").alias("__sa"), F.col("moy").alias("__moy"), "season")
    spread = (trend.join(keyed, (F.col("area") == F.col("__sa")) & (F.col("m") % 12 == F.col("__moy")))
                   .groupBy("area").agg(F.sqrt(F.avg(F.pow(F.col("r") - F.col("season"), 2))).alias("residual_sd")))
    future = fit.select("area", "slope", "intercept",
                        F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)).alias("m"))
    point = F.col("intercept") + F.col("slope") * F.col("m") + F.coalesce("season", F.lit(0.0))
    out = (future.withColumn("moy", F.col("m") % 12)
           .join(season, ["area", "moy"], "left")
           .join(spread, "area", "left")
           .withColumn("forecast_count", F.greatest(F.lit(0.0), point))
           .withColumn("sd", F.coalesce("residual_sd", F.lit(0.0))))
    return out.select("area", (F.col("m") / 12).cast("int").alias("year"),
                      (F.col("m") % 12 + 1).cast("int").alias("month"), "forecast_count",
                      F.greatest(F.lit(0.0), point - 1.96 * F.col("sd")).alias("lower_95"),
                      (F.greatest(F.lit(0.0), point) + 1.96 * F.col("sd")).alias("upper_95"))


# ---- job entry points -----------------------------------------------------

def arrest_outcome_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrest_outcome_model(all_incidents(spark, base_dir), table(spark, base_dir, "arrests"))


def arrest_outcome_model_evaluation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrest_outcome_model_evaluation(all_incidents(spark, base_dir), table(spark, base_dir, "arrests"))


def forecast_monthly_counts_by_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_monthly_counts(all_incidents(spark, base_dir))
