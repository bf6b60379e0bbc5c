"""Batch queries over a folder of landed tables (``trip_records``, ``zone_lookup``,
``trip_updates`` as Parquet). Each function takes ``(spark, tables_dir)`` and
returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import cleaning, completeness, occupancy, reports
from tripyard.plans.model import TripModel
from tripyard.session import new_work_dir
from tripyard.sources.sinks import (
    publish_view,
    write_partitioned,
    write_single_csv,
    write_table,
)


def stored(spark: SparkSession, df: DataFrame, name: str, partition_col: str | None = None,
           csv: bool = False, order: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a fully rebuilt Parquet table (optionally date-partitioned, optionally
    also as one CSV file) in a fresh work folder, and return the stored table."""
    path = new_work_dir(spark, name)
    if partition_col:
        write_partitioned(df, path, partition_col)
    else:
        write_table(df, path)
    out = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    if csv:
        write_single_csv(out, path + "_csv")
    return out.orderBy(*order) if order else out


def staged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, renamed trips, every row kept; published as the view ``stg_trips``."""
    return publish_view(TripModel(spark, tables_dir).stg_trips, "stg_trips")


def staged_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup with an integer id and lower-case names; view ``stg_zones``."""
    return publish_view(TripModel(spark, tables_dir).stg_zones, "stg_zones")


def silver_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips: boundary duration, validity filter, latest file per key, known zones."""
    return stored(spark, TripModel(spark, tables_dir).silver, "silver_trips")


def silver_trips_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrow cleaned trips: elapsed duration, one arbitrary row per key, known zones.

    Written partitioned by pickup date, next to the staged zones (id, borough, zone).
    """
    m = TripModel(spark, tables_dir)
    stored(spark, m.stg_zones.select("location_id", "borough", "zone"), "silver_zones")
    return stored(spark, m.silver_elapsed, "silver_trips_elapsed", "pickup_date")


def zone_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid deduplicated trips held back because a zone is NULL or unknown, with the reason.

    Written as a table of its own next to the silver trips.
    """
    m, home = TripModel(spark, tables_dir), new_work_dir(spark, "silver")
    held_back = cleaning.zone_quarantine(m.stg_trips, m.stg_zones)
    write_table(m.silver, f"{home}/silver_trips")
    write_table(held_back, f"{home}/zone_quarantine")
    return spark.read.schema(held_back.schema).parquet(f"{home}/zone_quarantine")


def dim_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone dimension (one row per lookup row)."""
    return stored(spark, TripModel(spark, tables_dir).dim_zone, "dim_zone")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension over silver pickup dates."""
    return stored(spark, TripModel(spark, tables_dir).dim_date, "dim_date", order=["date_day"])


def dim_date_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension in its exported form (Sunday-based weekday, day name)."""
    return TripModel(spark, tables_dir).dim_date_named


def fact_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip fact with the hashed surrogate key, built in full."""
    return stored(spark, TripModel(spark, tables_dir).fact, "fact_trip", "pickup_date")


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips, revenue and mean fare per mile over the fact."""
    return stored(spark, TripModel(spark, tables_dir).daily_metrics(), "daily_metrics",
                  order=["pickup_date"])


def daily_metrics_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report over the narrow silver trips."""
    return stored(spark, reports.daily_metrics(TripModel(spark, tables_dir).silver_elapsed),
                  "daily_metrics_elapsed", csv=True, order=["pickup_date"])


def payment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card and cash share per month over the narrow silver trips."""
    return stored(spark, reports.payment_share(TripModel(spark, tables_dir).silver_elapsed),
                  "card_vs_cash_share", csv=True, order=["pickup_month", "payment_type"])


def payment_share_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card and cash share per month over the fact."""
    return stored(spark, TripModel(spark, tables_dir).payment_share_star(), "card_vs_cash_share_star",
                  csv=True, order=["pickup_month", "payment_type"])


def payment_share_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card and cash share per month and pickup borough."""
    m = TripModel(spark, tables_dir)
    return reports.payment_share_by_borough(m.fact, m.dim_zone)


def tip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tip rate by pickup borough and hour."""
    return stored(spark, TripModel(spark, tables_dir).tip_rate(), "tip_rate",
                  order=[F.asc_nulls_last("pickup_borough"), "pickup_hour"])


def route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per directed zone pair per month."""
    return reports.route_totals(TripModel(spark, tables_dir).fact)


def route_totals_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route totals with borough and zone names of both ends."""
    m = TripModel(spark, tables_dir)
    return reports.route_totals_named(m.fact, m.dim_zone)


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten routes per month by trips, then revenue."""
    return stored(spark, TripModel(spark, tables_dir).top_routes(), "top_routes",
                  order=["pickup_month", "rank_in_month"])


def top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest pickup zones per month, with names."""
    m = TripModel(spark, tables_dir)
    return reports.top_pickup_zones(m.fact, m.dim_zone)


def hourly_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup date, hour and zone."""
    return reports.hourly_zone_demand(TripModel(spark, tables_dir).fact)


def borough_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics per pickup borough."""
    m = TripModel(spark, tables_dir)
    return reports.borough_daily_metrics(m.fact, m.dim_zone)


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average trips per day by weekday and pickup hour."""
    m = TripModel(spark, tables_dir)
    return reports.weekday_hour_profile(m.fact, m.dim_date_named)


def zone_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups, dropoffs and active dates per zone, zones without trips included."""
    m = TripModel(spark, tables_dir)
    return reports.zone_activity(m.fact, m.dim_zone)


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct directed routes per month."""
    from tripyard.operators import sketches

    return sketches.approx_distinct_routes(TripModel(spark, tables_dir).fact)


def fare_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per pickup date."""
    from tripyard.operators import sketches

    return sketches.fare_quantiles_daily(TripModel(spark, tables_dir).fact)


def heavy_hitter_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes with at least one percent of their month's trips."""
    from tripyard.operators import sketches

    return sketches.heavy_hitter_routes(TripModel(spark, tables_dir).fact)


def sampled_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips and revenue estimated from a one-percent hash sample of the fact."""
    from tripyard.operators import sketches

    return sketches.sampled_daily_metrics(TripModel(spark, tables_dir).fact)


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones ranked by weighted PageRank of the trip graph."""
    from tripyard.operators import graph

    return graph.zone_flow_rank(TripModel(spark, tables_dir).fact)


def zone_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the undirected trip graph."""
    from tripyard.operators import graph

    m = TripModel(spark, tables_dir)
    return graph.zone_reachability(m.fact, m.dim_zone)


def _model_dir(spark: SparkSession, name: str) -> str:
    from tripyard.session import new_work_dir

    return new_work_dir(spark, name)


def fare_estimator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the fare model on trips before April 2024, save it, predict April fares."""
    from tripyard.operators import models

    fact = TripModel(spark, tables_dir).persist_fact()
    train, test = models.split_by_date(fact)
    model = models.fit_fare_model(train)
    model.write().overwrite().save(_model_dir(spark, "fare_model"))
    return models.fare_predictions(model, test)


def duration_estimator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the duration model on trips before April 2024, save it, predict April durations."""
    from tripyard.operators import models

    fact = TripModel(spark, tables_dir).persist_fact()
    train, test = models.split_by_date(fact)
    model = models.fit_duration_model(train)
    model.write().overwrite().save(_model_dir(spark, "duration_model"))
    return models.duration_predictions(model, test)


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trip forecast for April 2024 from the January-March daily report."""
    import datetime as dt

    from tripyard.operators import models

    daily = TripModel(spark, tables_dir).daily_metrics()
    return models.forecast_daily_trips(daily, dt.date(2024, 1, 1), dt.date(2024, 3, 31),
                                       dt.date(2024, 4, 1), dt.date(2024, 4, 30))


def zone_demand_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones clustered by the shape of their hourly demand."""
    from tripyard.operators import models

    return models.zone_demand_clusters(TripModel(spark, tables_dir).fact)


def fare_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips scored by how unusual their fare is for the trip."""
    from tripyard.operators import models

    return models.fare_anomaly_scores(TripModel(spark, tables_dir).persist_fact())


def zone_pair_symmetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips each way per unordered zone pair and month, with the directional imbalance."""
    return reports.zone_pair_symmetry(TripModel(spark, tables_dir).fact)


def trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under way per hour, and the most at one instant."""
    return occupancy.trips_in_progress(TripModel(spark, tables_dir).fact)


def late_trip_forecast(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = _dt.datetime(2024, 5, 6, tzinfo=_dt.timezone.utc),
                       first: _dt.date = _dt.date(2024, 4, 1), last: _dt.date = _dt.date(2024, 4, 30)) -> DataFrame:
    """Trips per date from ``first`` to ``last``: known at ``as_of``, forecast from what had landed by then, and final."""
    m, then = TripModel(spark, tables_dir), TripModel(spark, tables_dir, F.col("ingested_at") <= F.lit(as_of))
    expected = completeness.expected_trips(then.fact, completeness.growth_ahead(then.raw_trips, as_of))
    final = m.fact.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("final_trips"))
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("pickup_date"))
    return (dates.join(expected, "pickup_date", "left").join(final, "pickup_date", "left")
                 .select("pickup_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("known_trips", "final_trips")],
                         F.coalesce("estimated_trips", F.lit(0.0)).alias("estimated_trips"))
                 .orderBy("pickup_date"))
