"""Data quality: the staging gate, declared data tests and the test suite.

Checks on one table are fused into a single aggregation (one scan computes
every count), instead of one scan per check. Tests that list offending values
are one grouped aggregation each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import boundary_minutes

ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]


class QualityError(ValueError):
    """A quality check failed; the message names table, column and count."""

    def __init__(self, table: str, column: str, rule: str, failures: int, detail: str = ""):
        self.table, self.column, self.rule, self.failures = table, column, rule, failures
        super().__init__(f"data quality check failed: {table}.{column} has {failures} rows "
                         f"violating {rule}{detail}")


# --- the staging gate ----------------------------------------------------------

@dataclass(frozen=True)
class Check:
    order: int
    column: str
    rule: str
    lo: float | None = None
    hi: float | None = None
    accepted: tuple = ()

    def violation(self) -> F.Column:
        """True for an offending row; NULL (not counted) where the rule lets NULL pass."""
        c = F.col(self.column)
        if self.rule == "not_null":
            return c.isNull()
        if self.rule == "accepted_values":
            return ~c.isin(*self.accepted)
        return ~c.between(self.lo, self.hi)


def gate_checks(min_duration: float = 0.0, max_duration: float = 300.0,
                max_distance: float = 100.0) -> list[Check]:
    """The seven staging checks in the order they are enforced."""
    return [
        Check(1, "pickup_ts", "not_null"),
        Check(2, "dropoff_ts", "not_null"),
        Check(3, "pu_location_id", "not_null"),
        Check(4, "do_location_id", "not_null"),
        Check(5, "payment_type", "accepted_values", accepted=tuple(ACCEPTED_PAYMENT_TYPES)),
        Check(6, "trip_duration_min", "range", min_duration, max_duration),
        Check(7, "trip_distance", "range", 0.0, max_distance),
    ]


def _check_rows(counts: DataFrame, checks: list[Check], table: str) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(ch.order).cast("int").alias("check_order"),
                              F.lit(table).alias("table_name"),
                              F.lit(ch.column).alias("column_name"),
                              F.lit(ch.rule).alias("rule"),
                              F.col(f"_c{ch.order}").cast("long").alias("failures"))
                     for ch in checks])
    return counts.select(F.inline(rows))


def gate_violations(staged_narrow: DataFrame, table: str = "stg_trips",
                    checks: list[Check] | None = None) -> DataFrame:
    """Violation count of every gate check, computed in one scan; one row per check."""
    checks = checks or gate_checks()
    counts = staged_narrow.agg(*[F.count_if(ch.violation()).alias(f"_c{ch.order}") for ch in checks])
    return _check_rows(counts, checks, table)


def first_failing_check(violations: DataFrame) -> DataFrame:
    """The first check (by order) with failures, or no row when all pass."""
    return violations.where(F.col("failures") > 0).orderBy("check_order").limit(1)


def enforce_gate(staged_narrow: DataFrame, table: str = "stg_trips",
                 checks: list[Check] | None = None) -> None:
    """Stop at the first failing gate check by raising :class:`QualityError`."""
    row = first_failing_check(gate_violations(staged_narrow, table, checks)).first()
    if row is not None:
        raise QualityError(row["table_name"], row["column_name"], row["rule"], row["failures"])


# --- declared data tests -------------------------------------------------------

# (table, column) pairs under the not-null test, in declaration order.
NOT_NULL_TESTS = [
    ("silver_trips", "pickup_ts"), ("silver_trips", "dropoff_ts"), ("silver_trips", "pickup_date"),
    ("silver_trips", "pu_location_id"), ("silver_trips", "do_location_id"),
    ("silver_trips", "trip_distance"), ("silver_trips", "fare_amount"),
    ("dim_zone", "zone_id"), ("dim_date", "date_day"),
    ("fact_trip", "trip_sk"), ("fact_trip", "pickup_date"),
]

UNIQUE_TESTS = [("dim_zone", "zone_id"), ("dim_date", "date_day"), ("fact_trip", "trip_sk")]

# (child table, child column, parent table, parent column)
RELATIONSHIP_TESTS = [
    ("silver_trips", "pu_location_id", "stg_zones", "location_id"),
    ("silver_trips", "do_location_id", "stg_zones", "location_id"),
    ("fact_trip", "pu_zone_id", "dim_zone", "zone_id"),
    ("fact_trip", "do_zone_id", "dim_zone", "zone_id"),
]


def not_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count per tested column; one fused aggregation per table."""
    parts = []
    for name in dict.fromkeys(t for t, _ in NOT_NULL_TESTS):
        cols = [c for t, c in NOT_NULL_TESTS if t == name]
        agg = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(c).cast("long").alias("failures")) for c in cols])
        parts.append(agg.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def may_repeat(table: DataFrame, column: str, most: int = 1000) -> DataFrame:
    """The rows whose value may occur more than once, or all if over ``most`` values may.

    Runs at once. It compares hashes, which take far less of a shuffle than long texts.
    """
    code = F.xxhash64(column)
    repeated = table.groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("code")
    codes = [r[0] for r in repeated.limit(most + 1).collect()]
    return table if len(codes) > most else table.where(code.isin(codes))


def repeated_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Each non-NULL tested key value occurring more than once, with its count."""
    parts = []
    for name, col in UNIQUE_TESTS:
        c = F.col(col)
        text = F.date_format(c, "yyyy-MM-dd") if col == "date_day" else c.cast("string")
        known = tables[name].where(c.isNotNull())
        parts.append((may_repeat(known, col) if col == "trip_sk" else known).groupBy(text.alias("value"))
                     .agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                             "value", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unaccepted_payment_types(silver: DataFrame) -> DataFrame:
    """Each non-NULL silver payment type outside 1-6 with its row count."""
    return (silver.where(~F.col("payment_type").isin(*ACCEPTED_PAYMENT_TYPES))
                  .groupBy("payment_type").agg(F.count(F.lit(1)).alias("occurrences"))
                  .orderBy("payment_type"))


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL foreign key values without a parent row, with their child row counts."""
    parts = []
    for child, ccol, parent, pcol in RELATIONSHIP_TESTS:
        parents = tables[parent].select(F.col(pcol).alias("_p")).where(F.col("_p").isNotNull()).distinct()
        parts.append(tables[child].where(F.col(ccol).isNotNull())
                     .join(parents, F.col(ccol) == F.col("_p"), "left_anti")
                     .groupBy(F.col(ccol).cast("int").alias("value"))
                     .agg(F.count(F.lit(1)).alias("occurrences"))
                     .select(F.lit(child).alias("table_name"), F.lit(ccol).alias("column_name"),
                             "value", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distance_out_of_range(staged: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Staged rows with distance below ``lo`` or above ``hi``; bounds and NULL pass."""
    return staged.where(~F.col("trip_distance").between(lo, hi))


def duration_out_of_range(staged: DataFrame, lo: int = 0, hi: int = 300) -> DataFrame:
    """Staged rows whose clock-minute duration lies outside ``[lo, hi]``; NULL passes."""
    return staged.where(~boundary_minutes("pickup_ts", "dropoff_ts").between(lo, hi))


def quality_suite(tables: dict[str, DataFrame], count_rows: bool = False) -> DataFrame:
    """All 21 declared tests, one row each with ``failures`` and ``passed``.

    ``tables`` maps stg_trips, stg_zones, silver_trips, dim_zone, dim_date and
    fact_trip to DataFrames. Row-level tests count violating rows; the unique
    and accepted-values tests count distinct offending values, or with ``count_rows``
    every row that has one. Every test runs whatever the others return.
    """
    offending = F.coalesce(F.sum("occurrences"), F.lit(0)) if count_rows else F.count(F.lit(1))
    nn = not_null_counts(tables).select("table_name", "column_name",
                                        F.lit("not_null").alias("rule"), "failures")
    rep = repeated_values(tables).groupBy("table_name", "column_name").agg(
        offending.alias("n"))
    uniq_keys = tables["fact_trip"].sparkSession.createDataFrame(
        [(t, c) for t, c in UNIQUE_TESTS], "table_name string, column_name string")
    uniq = (uniq_keys.join(rep, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", F.lit("unique").alias("rule"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("failures")))
    acc = unaccepted_payment_types(tables["silver_trips"]).agg(
        offending.alias("failures")).select(
        F.lit("silver_trips").alias("table_name"), F.lit("payment_type").alias("column_name"),
        F.lit("accepted_values").alias("rule"), F.col("failures").cast("long"))
    orphans = orphan_keys(tables).groupBy("table_name", "column_name").agg(
        F.sum("occurrences").alias("n"))
    rel_keys = tables["fact_trip"].sparkSession.createDataFrame(
        [(t, c) for t, c, _, _ in RELATIONSHIP_TESTS], "table_name string, column_name string")
    rel = (rel_keys.join(orphans, ["table_name", "column_name"], "left")
           .select("table_name", "column_name", F.lit("relationships").alias("rule"),
                   F.coalesce("n", F.lit(0)).cast("long").alias("failures")))
    stg = tables["stg_trips"]
    ranges = stg.agg(
        F.count_if(~F.col("trip_distance").between(0.0, 100.0)).alias("d"),
        F.count_if(~boundary_minutes("pickup_ts", "dropoff_ts").between(0, 300)).alias("t"))
    ranges = ranges.select(F.inline(F.array(
        F.struct(F.lit("stg_trips").alias("table_name"), F.lit("trip_distance").alias("column_name"),
                 F.lit("distance_range").alias("rule"), F.col("d").cast("long").alias("failures")),
        F.struct(F.lit("stg_trips").alias("table_name"), F.lit("trip_duration_min").alias("column_name"),
                 F.lit("duration_range").alias("rule"), F.col("t").cast("long").alias("failures")))))
    return (nn.unionByName(uniq).unionByName(acc).unionByName(rel).unionByName(ranges)
              .withColumn("passed", F.col("failures") == 0))
