"""Ad-exchange jobs over a data directory of landed tables.

Each function takes (spark, data_dir) and returns the DataFrame it defines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import ads, creatives
from strata.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def bid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.bid_rows(_t(spark, data_dir, "ad_requests"))


def dedup_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ads.dedup_ad_events(_t(spark, data_dir, "ad_impressions"))
    return d.select("event_id", "ts", "rid", "dsp_id", "crid", "ecpm", "dt", "hour")


def bid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.bid_counts(_t(spark, data_dir, "ad_requests"))


def impression_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.impression_revenue(_t(spark, data_dir, "ad_impressions"))


def click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.click_counts(_t(spark, data_dir, "ad_clicks"))


def hourly_ad_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.hourly_ad_funnel(_t(spark, data_dir, "ad_requests"), _t(spark, data_dir, "ad_impressions"),
                                _t(spark, data_dir, "ad_clicks"))


def bidder_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.bidder_daily_report(hourly_ad_funnel(spark, data_dir))


def top_creatives_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.top_creatives_daily(_t(spark, data_dir, "ad_impressions"), _t(spark, data_dir, "ad_clicks"))


def creative_scan_join(spark: SparkSession, data_dir: str) -> DataFrame:
    j = creatives.creative_scan_join(_t(spark, data_dir, "creative_submissions"), _t(spark, data_dir, "creative_scans"))
    return j.select("submission_id", "scan_id", "project_id", "dt", "hour", "crid", "scan_ts", "creative_url",
                    "scan_status")


def creative_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return creatives.alert_counts_to_date(_t(spark, data_dir, "creative_submissions"),
                                          _t(spark, data_dir, "creative_alerts"))


def creative_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return creatives.creative_exposure(_t(spark, data_dir, "ad_impressions"), _t(spark, data_dir, "ad_clicks"))


def creative_safety_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return creatives.creative_safety_report(
        _t(spark, data_dir, "creative_submissions"), _t(spark, data_dir, "creative_scans"),
        _t(spark, data_dir, "creative_alerts"),
        creatives.exposure_history(_t(spark, data_dir, "ad_impressions"), _t(spark, data_dir, "ad_clicks")))
