"""runlens: query-workload analytics and run-to-run regression analysis on Spark.

The package mines a BI server's query history for distinct workloads, turns
replay run logs into a partitioned run archive (in batch or as a stream),
fingerprints and redacts results, compares two runs on failures, statuses,
row counts, result contents and latency, and answers the workload's cube
queries (measures, slices, drill-downs, cross-tabulations) over a star schema.

Every job is a DataFrame transformation; nothing is collected to the driver
except the few configuration values a job needs to plan itself.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
