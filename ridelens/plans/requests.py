"""Queries over the API request log, answered in bulk against the trip store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import requests as request_ops
from ridelens.plans.dashboard import _trips
from ridelens.sources.tables import read_api_requests, table_path
from ridelens.sources.workspace import checkpointed


log = logging.getLogger(__name__)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_api_requests(spark, table_path(data_dir, "api_requests"))


def _report_refusals(requests: DataFrame, endpoints: tuple[str, ...]) -> None:
    """Log how many requests of ``endpoints`` are refused, per reason (a small aggregate)."""
    refused = request_ops.reject_invalid_requests(requests).where(F.col("endpoint").isin(*endpoints))
    for row in refused.groupBy("endpoint", "reason").count().collect():
        log.warning("refused %d %s requests: %s", row["count"], row["endpoint"], row["reason"])


def reject_invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests refused because of their limit, with the reason."""
    return request_ops.reject_invalid_requests(_requests(spark, data_dir))


REJECT_INVALID_REQUESTS_SQL = """
SELECT request_id, endpoint, limit_n,
       CASE WHEN endpoint = '/trips' AND limit_n > 1000 THEN 'limit_over_max' ELSE 'limit_negative' END AS reason
FROM api_requests
WHERE (endpoint = '/trips' AND (limit_n > 1000 OR limit_n < 0)) OR (endpoint = '/top-zones' AND limit_n < 0)
"""


def answer_listing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page of trips every logged listing request gets; refused requests are logged."""
    requests = _requests(spark, data_dir)
    _report_refusals(requests, (request_ops.LISTING,))
    return request_ops.answer_listing_requests(requests, _trips(spark, data_dir))


ANSWER_LISTING_REQUESTS_SQL = """
WITH asked AS (
  SELECT request_id, nullif(city, '') AS city, nullif(date, '') AS date, coalesce(limit_n, 100) AS lim
  FROM api_requests WHERE endpoint = '/trips'
), matched AS (
  SELECT a.request_id, a.lim, t.trip_id,
         row_number() OVER (PARTITION BY a.request_id ORDER BY t."timestamp" ASC NULLS LAST, t.trip_id) AS rn
  FROM asked a JOIN trips t
    ON (a.city IS NULL OR t.city = a.city) AND (a.date IS NULL OR t.date = a.date)
  WHERE a.lim BETWEEN 0 AND 1000
)
SELECT request_id, CAST(rn AS INTEGER) AS row_no, trip_id FROM matched WHERE rn <= lim
"""


def answer_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows every logged daily, hourly and top-zones request returns; refused ones are logged."""
    requests = _requests(spark, data_dir)
    _report_refusals(requests, (request_ops.TOP_ZONES,))
    # The series are small; checkpointing them lets every answer share one scan of the trips.
    series = checkpointed(request_ops.stat_series(_trips(spark, data_dir)))
    return request_ops.answer_stats_from_series(requests, series)


ANSWER_STATS_REQUESTS_SQL = """
WITH asked AS (SELECT request_id, endpoint, nullif(city, '') AS city, limit_n FROM api_requests),
daily AS (
  SELECT a.request_id, a.endpoint, t.date, NULL::INTEGER AS hour, NULL::VARCHAR AS zone, count(*) AS trip_count
  FROM asked a JOIN trips t ON a.city IS NULL OR t.city = a.city
  WHERE a.endpoint = '/stats/daily' GROUP BY a.request_id, a.endpoint, t.date
),
hourly AS (
  SELECT a.request_id, a.endpoint, NULL::VARCHAR AS date, t.hour, NULL::VARCHAR AS zone, count(*) AS trip_count
  FROM asked a JOIN trips t ON a.city IS NULL OR t.city = a.city
  WHERE a.endpoint = '/stats/hourly' GROUP BY a.request_id, a.endpoint, t.hour
),
zones AS (
  SELECT zone_start AS zone, count(*) AS trip_count,
         row_number() OVER (ORDER BY count(*) DESC, zone_start ASC NULLS FIRST) AS rn
  FROM trips GROUP BY zone_start
),
top AS (
  SELECT a.request_id, a.endpoint, NULL::VARCHAR AS date, NULL::INTEGER AS hour, z.zone, z.trip_count
  FROM asked a JOIN zones z ON z.rn <= coalesce(a.limit_n, 10)
  WHERE a.endpoint = '/top-zones' AND coalesce(a.limit_n, 10) >= 0
)
SELECT * FROM daily UNION ALL SELECT * FROM hourly UNION ALL SELECT * FROM top
"""
