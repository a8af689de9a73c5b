"""Job that imports saved text snapshots into a table."""

from pyspark.sql import DataFrame

from moodline.sources.snapshots import filter_invalid_site_lines, parse_site_snapshots
from moodline.storage.versions import publish_tables


def import_snapshots(lines: DataFrame, table: str, quarantine: str) -> None:
    """Publish one row per site and snapshot, and quarantine invalid lines."""
    outputs = {
        table: parse_site_snapshots(lines),
        quarantine: filter_invalid_site_lines(lines),
    }
    publish_tables(lines.sparkSession, outputs)
