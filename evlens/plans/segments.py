"""The linear price model fitted per vehicle type, against the one fitted on all vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.operators.models import fit_linear, grouped_sse, label_stats
from evlens.plans import populations as pop
from evlens.plans.features import BASE_FEATURES
from evlens.plans.price_models import LABEL, model_inputs

COLLINEAR = 1e-10


def segmented_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares price model of each vehicle type, and its held-out error beside the common model's.

    One aggregation gives every type's co-moments, from which the coefficients
    follow in closed form. They are NULL when the solution is not unique. Errors
    are summed over distinct (range, year) points, so a type that holds most
    vehicles is still cheap to join with its coefficients.
    """
    inputs = model_inputs(spark, data_dir)
    train = F.col("split") == "train"
    pooled = fit_linear(inputs.filter(train), BASE_FEATURES, LABEL)

    def of_train(name: str) -> Column:
        return F.when(train, F.col(name).cast("double"))

    r, y, p = of_train(pop.RANGE), of_train(pop.YEAR), of_train(LABEL)
    moments = inputs.groupBy("ev_type").agg(
        F.count_if(train).alias("n_train"),
        F.count_if(~train).alias("n_test"),
        F.avg(r).alias("mr"), F.avg(y).alias("my"), F.avg(p).alias("mp"),
        F.var_pop(r).alias("rr"), F.var_pop(y).alias("yy"), F.covar_pop(r, y).alias("ry"),
        F.covar_pop(r, p).alias("rp"), F.covar_pop(y, p).alias("yp"),
    )
    spread = F.sqrt(F.col("rr") * F.col("yy"))
    unique = (F.col("n_train") >= 3) & (spread > 0) & (spread - F.abs("ry") > COLLINEAR * spread)
    det = F.when(unique, F.col("rr") * F.col("yy") - F.col("ry") * F.col("ry"))
    fits = (
        moments.withColumn("coef_range", F.expr("rp * yy - yp * ry") / det)
        .withColumn("coef_year", F.expr("yp * rr - rp * ry") / det)
        .withColumn("intercept", F.expr("mp - coef_range * mr - coef_year * my"))
        .select("ev_type", "n_train", "n_test", "intercept", "coef_range", "coef_year")
    )
    points = label_stats(inputs.filter(~train), ["ev_type", *BASE_FEATURES], LABEL)
    own = F.col("intercept") + F.col("coef_range") * F.col(pop.RANGE) + F.col("coef_year") * F.col(pop.YEAR)
    return (
        fits.join(points, "ev_type", "left")
        .groupBy(*fits.columns)
        .agg(
            F.sqrt(F.sum(grouped_sse(own)) / F.sum("w")).alias("rmse_segment"),
            F.sqrt(F.sum(grouped_sse(pooled.prediction())) / F.sum("w")).alias("rmse_pooled"),
        )
    )
