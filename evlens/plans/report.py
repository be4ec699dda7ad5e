"""The whole registration study end to end, summarised in one long-form table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.operators.models import feature_importances
from evlens.plans import charts, correlations, price_models, profiles, rankings


def _section(df: DataFrame, section: str, item, value) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        item.cast("string").alias("item"),
        value.cast("double").alias("value"),
    )


def ev_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(section, item, value) rows covering every stage of the study.

    Profiles the table, counts the populations and repeated rows, summarises
    the cleaned range and price, gives the figures behind each chart (range
    histogram, box plots by make, monthly trend, vehicle types), ranks
    counties, cities, models and districts, correlates range, price and year,
    and fits and compares every price model on one split.
    Each part is a small aggregate; only those results meet in the union.
    Importances are those of the forest and of 20 boosted trees on range and year.
    """
    comparison, fitted, train = price_models.fit_price_models(spark, data_dir)
    importances = feature_importances(spark, fitted["random_forest"], "random_forest").unionByName(
        price_models.boosted_importances(spark, train)
    )
    boxes = charts.range_box_stats_by_make(spark, data_dir)
    box_figures = F.array(
        *[
            F.struct(F.lit(c).alias("stat"), F.col(c).cast("double").alias("v"))
            for c in boxes.columns
            if c != "make"
        ]
    )
    points = charts.segment_scatter(spark, data_dir)
    parts = [
        _section(profiles.population_funnel(spark, data_dir), "population", F.col("population"), F.col("n")),
        _section(
            profiles.missing_value_counts(spark, data_dir), "missing", F.col("column_name"), F.col("n_missing")
        ),
        _section(
            profiles.describe_range_price(spark, data_dir).select(
                "column_name", F.inline(F.array(
                    F.struct(F.lit("n").alias("stat"), F.col("n").cast("double").alias("v")),
                    F.struct(F.lit("mean").alias("stat"), F.col("mean").alias("v")),
                    F.struct(F.lit("stddev").alias("stat"), F.col("stddev").alias("v")),
                    F.struct(F.lit("min").alias("stat"), F.col("min_value").alias("v")),
                    F.struct(F.lit("max").alias("stat"), F.col("max_value").alias("v")),
                ))
            ),
            "describe",
            F.concat_ws(".", "column_name", "stat"),
            F.col("v"),
        ),
        _section(charts.range_histogram(spark, data_dir), "range_histogram", F.col("bin"), F.col("n")),
        _section(
            rankings.county_range_extremes(spark, data_dir),
            "county_range_extremes",
            F.concat_ws(":", "side", "rank", "county"),
            F.col("mean_range"),
        ),
        _section(rankings.top_cities(spark, data_dir), "top_cities", F.concat_ws(":", "rank", "city"), F.col("n")),
        _section(rankings.top_models(spark, data_dir), "top_models", F.concat_ws(":", "rank", "model"), F.col("n")),
        _section(
            rankings.top_districts(spark, data_dir),
            "top_districts",
            F.concat_ws(":", "rank", "legislative_district"),
            F.col("n"),
        ),
        _section(rankings.state_mean_range(spark, data_dir), "state_mean_range", F.col("state"), F.col("mean_range")),
        _section(
            profiles.duplicate_row_count(spark, data_dir), "duplicates", F.lit("repeated_rows"), F.col("n_duplicates")
        ),
        _section(
            charts.monthly_registration_counts(spark, data_dir), "monthly_registrations", F.col("month_end"), F.col("n")
        ),
        _section(
            boxes.select("make", F.inline(box_figures)), "range_box_by_make", F.concat_ws("|", "make", "stat"), F.col("v")
        ),
        _section(
            points.groupBy("segment").agg(F.sum("n").alias("n")), "segment_rows", F.col("segment"), F.col("n")
        ),
        _section(
            correlations.correlation_matrix(spark, data_dir),
            "correlation",
            F.concat_ws("|", "col_x", "col_y"),
            F.col("r"),
        ),
        _section(comparison, "model_rmse", F.col("model"), F.col("rmse")),
        _section(
            importances,
            "feature_importance",
            F.concat_ws("|", "model", "feature"),
            F.col("importance"),
        ),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report
