"""A star schema that is built and tested beside the published one, and takes its place as a whole or not at all.

Every build has a folder of its own below ``root/builds``. A small record in
``root/published`` names the build that counts, so all nine tables change at one instant
and stay readable meanwhile. Staged rows are stored with their build: views of the landed
files would change with the next delivery, whether it is published or not.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.quality import quality_suite
from tripyard.plans.jobs import STAR_TABLES, run_star_schema, star_table_paths
from tripyard.plans.model import TripModel
from tripyard.sources import files
from tripyard.sources.sinks import publish_view, write_table

_log = logging.getLogger(__name__)


def _records(spark: SparkSession, root: str) -> list[str]:
    return [name for name, _ in files.entries(spark, f"{root}/published") if name.endswith(".json")]


def published(spark: SparkSession, root: str) -> dict:
    """The published build: its folder ``build`` and its ``rows`` per table; empty if there is none yet."""
    names = _records(spark, root)
    return json.loads(files.read_text(spark, f"{root}/published/{names[-1]}")) if names else {}


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All nine tables of the published build, by name."""
    return _read_build(spark, f"{root}/{published(spark, root)['build']}")


def _read_build(spark: SparkSession, build: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in star_table_paths(build).items()}


def violated_shares(tables: dict[str, DataFrame], rows: dict[str, int]) -> dict[str, float]:
    """The share of its table's rows that violate each data test, for tests that any row violates.

    Every row with a repeated key or a value that isn't accepted counts.
    """
    failed = quality_suite(tables, count_rows=True).where("failures > 0").collect()
    return {f"{t.table_name}.{t.column_name} {t.rule}": t.failures / rows[t.table_name] for t in failed}


def build_and_publish(spark: SparkSession, model: TripModel, root: str, max_share: float = 0.1) -> tuple[bool, dict[str, float]]:
    """Build the star schema in full, run all data tests on it, and publish it if they allow.

    It is refused if more than ``max_share`` of a table's rows violate any one test; smaller
    shares only warn. Then the published tables and the staging views stay as they were.
    Returns whether it was published, and the share of rows per violated test.
    """
    name = f"builds/{uuid.uuid4().hex}"
    build = f"{root}/{name}"
    paths = star_table_paths(build)

    def store(staged: DataFrame, table: str) -> DataFrame:
        write_table(staged, paths[table])
        return spark.read.schema(staged.schema).parquet(paths[table])

    rows = {r.table_name: r.row_count for r in run_star_schema(spark, model, build, stage=store).collect()}
    shares = violated_shares(_read_build(spark, build), rows)
    accepted = all(share <= max_share for share in shares.values())
    for test, share in shares.items():
        _log.warning("%s: violated by %.4f of the rows%s", test, share, "" if share <= max_share else ", build refused")
    if accepted:
        files.make_folder(spark, f"{root}/published")
        number = int(_records(spark, root)[-1].split(".")[0]) + 1 if published(spark, root) else 1
        files.write_text(spark, f"{root}/published/{number:08d}.json", json.dumps({"build": name, "rows": rows}))
        tables = read_published(spark, root)
        for view in (table for table, layer in STAR_TABLES if layer == "staging"):
            publish_view(tables[view], view)
    return accepted, shares
