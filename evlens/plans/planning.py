"""Queries for planning ahead: registrations to expect, how long vehicles stay, electric models to switch to."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evlens.functions.numeric import null_if_zero
from evlens.functions.text import normalized_label
from evlens.operators.versions import normalized_op
from evlens.plans import populations as pop
from evlens.sources.sinks import work_location, write_table
from evlens.sources.tables import read_combustion, read_updates

SEASON_YEARS = 3
GROWTH_LIMITS = (0.5, 2.0)


def _month_weights(totals: Mapping[int, int], origin: int) -> list[float]:
    """What share of a county's last twelve months to expect in each of the twelve months after `origin`.

    `totals` has the registrations of all counties per month number. The share of
    a calendar month in the last years gives the season; the last year against
    the one before gives the growth, within limits, as a short history tells little.
    """
    def year(back: int) -> int:
        return sum(totals.get(m, 0) for m in range(origin - 12 * back - 11, origin - 12 * back + 1))

    lowest, highest = GROWTH_LIMITS
    growth = min(max(year(0) / year(1), lowest), highest) if year(1) else 1.0
    seasons = [sum(totals.get(origin + ahead - 12 * back, 0) for back in range(1, SEASON_YEARS + 1)) for ahead in range(1, 13)]
    return [growth * s / sum(seasons) if sum(seasons) else 0.0 for s in seasons]


def adoption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly registrations per county: the last twelve months against their forecast, and the next twelve.

    A county's last twelve months are spread over the next twelve by the season and
    growth of all counties together, which are steadier than its own. Forecasts of
    the known months use only what was registered before them. The driver sees one
    total per calendar month; a county is reduced to its monthly counts.
    """
    registrations = pop.raw(spark, data_dir).select(pop.VEHICLE_KEY, pop.EVENT_TIME, "county").filter(F.col("county").isNotNull()).distinct()
    month = (F.year(pop.EVENT_TIME) * 12 + F.month(pop.EVENT_TIME) - 1).alias("month")
    counts = write_table(
        registrations.groupBy("county", month).agg(F.count(F.lit(1)).alias("n")), work_location(spark, data_dir, "monthly_counts")
    )
    totals = {r["month"]: r["n"] for r in counts.groupBy("month").agg(F.sum("n").alias("n")).collect()}
    last = max(totals, default=0)
    weights = _month_weights(totals, last - 12) + _month_weights(totals, last)

    counties = counts.groupBy("county").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("known"))
    rows = counties.select("county", "known", F.posexplode(F.sequence(F.lit(last - 11), F.lit(last + 12))).alias("place", "month"))

    def registered(at: Column) -> Column:
        return F.coalesce(F.try_element_at("known", at), F.lit(0).cast("bigint"))

    is_test = F.col("place") < 12
    origin = F.when(is_test, last - 12).otherwise(last)
    year = F.aggregate(F.sequence(origin - 11, origin), F.lit(0).cast("bigint"), lambda total, m: total + registered(m))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("place") + 1)
    return rows.select(
        "county",
        F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))).alias("month_end"),
        F.when(is_test, "test").otherwise("future").alias("phase"),
        F.when(is_test, registered(F.col("month"))).alias("n_actual"),
        registered(F.col("month") - 12).alias("n_year_ago"),
        (year * weight).alias("forecast"),
    )


def vehicle_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of vehicles still registered after each year, per vehicle type (Kaplan-Meier estimate).

    A vehicle counts from its first registration to its deregistration, or to the
    latest event of the data if it is still registered. One aggregation reduces it
    to its first and last events, however many it has; the estimate then works
    on the number of vehicles per whole day.
    """
    order = ["at", "is_change", "loaded_at", "change_id"]
    op = normalized_op()
    registered = pop.raw(spark, data_dir).select(
        pop.VEHICLE_KEY, F.col(pop.EVENT_TIME).alias("at"), F.lit(0).alias("is_change"), F.col(pop.LOAD_TIME).alias("loaded_at"),
        F.lit(None).cast("bigint").alias("change_id"), F.lit(True).alias("present"), "ev_type",
    )
    changed = read_updates(spark, data_dir).filter(op.isin("UPSERT", "DELETE")).select(
        pop.VEHICLE_KEY, F.col("changed_at").alias("at"), F.lit(1).alias("is_change"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"), "change_id", (op == "UPSERT").alias("present"), "ev_type",
    )
    vehicles = registered.unionByName(changed).groupBy(pop.VEHICLE_KEY).agg(
        F.min(F.when(F.col("present"), F.col("at"))).alias("start"),
        F.max(F.struct(*order, "present")).alias("end"),
        F.max(F.when(F.col("present"), F.struct(*order, "ev_type"))).alias("seen"),
    )
    # At most one row per vehicle type and pair of days is left before the latest event is added.
    latest = registered.select("at").union(changed.select("at")).agg(F.max("at").alias("latest"))
    left = ~F.col("end.present")
    until = F.when(left, F.col("end.at")).otherwise(F.col("latest"))
    days = F.floor(F.timestamp_diff("SECOND", F.col("start"), until) / 86_400)
    daily = (
        vehicles.filter(F.col("start").isNotNull()).crossJoin(F.broadcast(latest))
        .groupBy(F.col("seen.ev_type").alias("ev_type"), days.alias("days"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(left).alias("n_left"))
    )
    longest_first = Window.partitionBy("ev_type").orderBy(F.desc("days"))
    stayed = F.log1p(-F.col("n_left") / F.sum("n").over(longest_first))
    yearly = daily.withColumn("stayed", stayed).groupBy("ev_type", F.floor(F.col("days") / 365).alias("years")).agg(
        F.sum("n").alias("n"), F.sum("stayed").alias("stayed")
    )
    by_years = Window.partitionBy("ev_type").orderBy("years")
    before = F.sum("stayed").over(by_years.rowsBetween(Window.unboundedPreceding, -1))
    ages = yearly.select(
        "ev_type",
        F.coalesce(F.lag("years").over(by_years), F.lit(0)).alias("after"),
        "years",
        F.sum("n").over(by_years.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("n_at_risk"),
        F.exp(F.coalesce(before, F.lit(0.0))).alias("survival"),
    ).filter(F.col("years") > F.col("after"))
    age = F.explode(F.sequence(F.col("after") + 1, F.col("years"))).alias("age_years")
    return ages.select("ev_type", age, "n_at_risk", "survival").withColumn("age_years", F.col("age_years").cast("int"))


N_ALTERNATIVES = 3


def _priced_models(vehicles: DataFrame, *medians: str) -> DataFrame:
    """Models with a known price: make, model, model year and the exact medians of the columns' known values."""
    labelled = pop.current(vehicles).withColumn("make", normalized_label("make")).withColumn("model", normalized_label("model"))
    named = labelled.filter(F.col("make").isNotNull() & F.col("model").isNotNull() & F.col(pop.YEAR).isNotNull())
    middle = [F.percentile(null_if_zero(c).cast("double"), F.lit(0.5)).alias(c) for c in medians]
    return named.groupBy("make", "model", pop.YEAR).agg(*middle).filter(F.col(pop.PRICE).isNotNull())


def electric_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each combustion model, the three electric models of its year that are closest in list price.

    Models of a year are never paired with each other. Both kinds are sorted by
    price together, and a combustion model looks at the three nearest electric
    prices on either side; of one price, only the first three models can matter.
    """
    columns = [pop.VEHICLE_KEY, pop.LOAD_TIME, "make", "model", pop.YEAR, pop.PRICE]
    electric = _priced_models(pop.raw(spark, data_dir).select(*columns, pop.RANGE), pop.PRICE, pop.RANGE)
    combustion = _priced_models(read_combustion(spark, data_dir).select(*columns), pop.PRICE)

    choice = F.struct("make", "model", F.col(pop.PRICE).alias("price"), F.col(pop.RANGE).alias("range"))
    same_price = Window.partitionBy(pop.YEAR, pop.PRICE).orderBy("make", "model")
    first = electric.withColumn("place", F.row_number().over(same_price)).filter(F.col("place") <= N_ALTERNATIVES)
    prices = first.groupBy(pop.YEAR, pop.PRICE).agg(F.collect_list(choice).alias("models"))
    by_price = Window.partitionBy(pop.YEAR).orderBy(pop.PRICE)

    def and_next(step) -> Column:
        others = [F.coalesce(step("models", i).over(by_price), F.array()) for i in range(1, N_ALTERNATIVES)]
        return F.concat("models", *others)

    prices = prices.select(pop.YEAR, pop.PRICE, F.lit(0).alias("kind"), and_next(F.lag).alias("below"), and_next(F.lead).alias("above"))
    wanted = combustion.select(pop.YEAR, pop.PRICE, F.lit(1).alias("kind"), "make", "model")
    # At equal prices electric models come first, so they are below.
    together = Window.partitionBy(pop.YEAR).orderBy(pop.PRICE, "kind")
    below = F.last("below", ignorenulls=True).over(together.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    backwards = Window.partitionBy(pop.YEAR).orderBy(F.desc(pop.PRICE), F.desc("kind"))
    above = F.last("above", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = prices.unionByName(wanted, allowMissingColumns=True).select(
        pop.YEAR, pop.PRICE, "kind", "make", "model", F.concat(F.coalesce(below, F.array()), F.coalesce(above, F.array())).alias("near")
    ).filter(F.col("kind") == 1)
    ranked = F.array_sort(
        F.transform("near", lambda m: F.struct(F.abs(m["price"] - F.col(pop.PRICE)).alias("apart"), m["make"], m["model"], m["price"], m["range"]))
    )
    best = F.posexplode(F.slice(ranked, 1, N_ALTERNATIVES)).alias("place", "m")
    return near.select("make", "model", pop.YEAR, F.col(pop.PRICE).alias("price"), best).select(
        "make", "model", pop.YEAR, (F.col("place") + 1).alias("rank"), "price",
        F.col("m.make").alias("electric_make"), F.col("m.model").alias("electric_model"),
        F.col("m.price").alias("electric_price"), F.col("m.range").alias("electric_range"),
    )
