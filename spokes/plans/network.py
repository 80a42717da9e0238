"""Jobs over the station network formed by trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.operators import graph as G
from spokes.plans.common import ENRICHED_TRIPS_SQL, enriched_from_tables
from spokes.workspace import shared_root


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of stations over trips between stations."""
    shared_root(spark)
    return G.station_flow_rank(enriched_from_tables(spark, data_dir))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of stations linked by trips."""
    shared_root(spark)
    return G.station_components(enriched_from_tables(spark, data_dir))


STATION_COMPONENTS_SQL = ENRICHED_TRIPS_SQL.replace("WITH legacy AS", "WITH RECURSIVE legacy AS", 1) + """
, links AS (
  SELECT DISTINCT start_station_id AS a, end_station_id AS b FROM canonical
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
), edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
nodes AS (
  SELECT start_station_id AS n FROM canonical WHERE start_station_id IS NOT NULL
  UNION SELECT end_station_id FROM canonical WHERE end_station_id IS NOT NULL
), reach(n, m) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT r.n, e.b FROM reach r JOIN edges e ON r.m = e.a
), comp AS (SELECT n, min(m) AS component FROM reach GROUP BY n)
SELECT n AS station_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
