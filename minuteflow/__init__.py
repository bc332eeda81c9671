"""minuteflow: Spark-native analytics for intraday (minute) price bars.

The package turns raw vendor bar files into a clean, gap-filled, normalised
bar table partitioned by ticker, scores data completeness, derives window
features, merges new rows and feature columns into stored tables, and
searches the bars for runs, zig-zag shapes and rule-based trading intervals.

Every operator is a function from DataFrames to a DataFrame.  Work is
declared with the DataFrame API so that Catalyst prunes columns, pushes
filters into the parquet scan and plans the shuffles; Python runs inside
tasks only where a data-dependent loop has no columnar form (the zig-zag
matcher and user-supplied functions).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
