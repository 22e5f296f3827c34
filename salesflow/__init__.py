"""salesflow: sales and transaction analytics as composable Spark DataFrame jobs.

The package reads retail tables (a transaction star, daily unit reports and flat
order lines), cleans and enriches them, reports totals by product, region, month
and delivery file, keeps a live regional leaderboard over arriving files, and
generates reproducible synthetic datasets.  Every job is a function that takes a
SparkSession (or DataFrames) and returns a lazy DataFrame, so Catalyst plans the
whole query and the caller chooses the action.

Layout:
    functions  -- column expressions (missing-value handling, rounding, dates,
                  constant lookups, reproducible random draws)
    sources    -- table loading, file readers and sinks
    operators  -- reusable DataFrame operators (joins, cleaning, aggregation,
                  profiling, data-quality checks, ordinals)
    plans      -- the named jobs built from the operators
    streaming  -- the live regional monitor over a folder of JSON Lines files
"""

__version__ = "0.1.0"
