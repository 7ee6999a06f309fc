"""Area-hours reported on several lines."""

from wattcast.plans import archive
from wattcast.plans.common import open_tables


def test_conflicts_are_looked_up_once(spark, sf0001):
    lines = open_tables(spark, sf0001).load_archive
    report, losers = archive.conflicts(lines)
    assert lines.inputFiles() and not report.inputFiles() and not losers.inputFiles()
    rows = report.collect()
    assert rows and losers.count() == sum(r.copies - 1 for r in rows)
