"""Queries over the text snapshots saved by running deployments."""

from pyspark.sql import DataFrame, SparkSession

from moodline.jobs.snapshots import import_snapshots
from moodline.reports.snapshots import (
    combine_site_series,
    compute_hourly_trend,
    find_lead_runs,
    find_outages,
)
from moodline.sources.datasets import load
from moodline.sources.snapshots import parse_site_snapshots
from moodline.storage.scratch import create_scratch_folder
from moodline.storage.versions import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "snapshot_lines", spread=False)


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load saved text snapshots into one typed table, quarantining invalid lines."""
    work_dir = create_scratch_folder(spark)
    import_snapshots(
        _lines(spark, data_dir), f"{work_dir}/snapshots", f"{work_dir}/quarantine"
    )
    return read_table(spark, f"{work_dir}/snapshots")


def snapshot_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ten-second snapshots into an hourly sentiment trend per site."""
    return compute_hourly_trend(parse_site_snapshots(_lines(spark, data_dir)))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which a site saved no snapshots because its job or feed was down."""
    return find_outages(parse_site_snapshots(_lines(spark, data_dir)))


def snapshot_lead_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's consecutive snapshots into runs with the same majority sentiment."""
    return find_lead_runs(parse_site_snapshots(_lines(spark, data_dir)))


def combine_site_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site's counts to common ten-second intervals and sum them across sites."""
    return combine_site_series(parse_site_snapshots(_lines(spark, data_dir)))
