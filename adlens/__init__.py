"""Ad-performance analytics on Spark.

Data-quality rule reports, factor profiles, ratio features, distribution and
correlation tables, daily-feed restatement handling, correction merges,
regression of funnel counts, budget-response search, clustering and one-sided
tests between audience groups.  Every operator takes DataFrames and returns a
DataFrame; the work runs on the cluster and gives the same answer for any
partitioning of the input.
"""

__version__ = "0.1.0"
