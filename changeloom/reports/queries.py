"""Entry points that run each report on the raw table of a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.reports import categories, domains, editors, pages, trends
from changeloom.sources.dataset import Dataset


def dense_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zero-filled hourly time series per wiki for charting."""
    return domains.dense_hourly_series(Dataset(spark, data_dir).stream_changes())


def top_domains_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active wikis per hour."""
    return domains.top_domains_hourly(Dataset(spark, data_dir).stream_changes())


def domain_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in hourly edit counts relative to the preceding day."""
    return domains.domain_spikes(Dataset(spark, data_dir).stream_changes())


def domain_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week edit growth per wiki."""
    return domains.domain_weekly_growth(Dataset(spark, data_dir).stream_changes())


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users for every combination of wiki, type, namespace and bot flag."""
    return domains.activity_cube(Dataset(spark, data_dir).stream_changes())


def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of human edits across the week for each wiki."""
    return domains.weekly_rhythm(Dataset(spark, data_dir).stream_changes())


def bot_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each wiki's daily edits by editor type."""
    return domains.bot_share_daily(Dataset(spark, data_dir).stream_changes())


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most edited articles per wiki and day."""
    return pages.top_pages_daily(Dataset(spark, data_dir).stream_changes())


def cross_site_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles edited on at least three wikis in a day, and where each was edited first."""
    return pages.cross_site_titles(Dataset(spark, data_dir).stream_changes())


def page_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with at least five distinct human editors within an hour."""
    return pages.page_bursts(Dataset(spark, data_dir).stream_changes())


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of human editors who repeatedly alternate edits on a page."""
    return pages.edit_wars(Dataset(spark, data_dir).stream_changes())


def new_page_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each page's creation to its first edit by another human editor."""
    return pages.new_page_first_response(Dataset(spark, data_dir).stream_changes())


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty trending pages per day."""
    return trends.trending_pages(Dataset(spark, data_dir).stream_changes())


def trending_comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty trending terms in edit summaries per day."""
    return trends.trending_comment_terms(Dataset(spark, data_dir).stream_changes())


def rolling_active_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling seven-day and first-time editors per wiki."""
    return editors.rolling_active_editors(Dataset(spark, data_dir).stream_changes())


def editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's edits."""
    return editors.editor_sessions(Dataset(spark, data_dir).stream_changes())


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of first-time editors."""
    return editors.editor_retention(Dataset(spark, data_dir).stream_changes())


def edit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each wiki's edits are among its most active accounts."""
    return editors.edit_concentration(Dataset(spark, data_dir).stream_changes())


def unflagged_fast_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with bot-like edit rates but no bot flag."""
    return editors.unflagged_fast_editors(Dataset(spark, data_dir).stream_changes())


def undone_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each account's edits are reverted."""
    return editors.undone_edits(Dataset(spark, data_dir).stream_changes())


def category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily edits per category, using category membership as of each edit."""
    return categories.category_activity(Dataset(spark, data_dir).stream_changes())
