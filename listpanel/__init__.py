"""listpanel: Spark jobs for registered-population panels.

The library turns monthly patient lists of primary-care practices, their
payments, regulator records and small-area statistics into period
statistics, best registry records, practice deprivation scores, cohorts and
trend/change reports.  Every operator takes and returns Spark DataFrames and
is written with built-in Spark SQL functions so that Catalyst can push
filters to the scan, prune columns and aggregate partially before shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
