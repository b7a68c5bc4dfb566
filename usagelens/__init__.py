"""Usage analytics for AI coding assistants on Apache Spark.

The package turns landed assistant transcripts, editor billing pages, daily
productivity pulls and hook payloads into one deduplicated event table, links
sessions to issue-tracker tasks, and reports tokens, cost, latency, tool use,
errors, acceptance rates and effort per task.  Every operator is a function
from DataFrames to a DataFrame, so Catalyst plans and optimises the whole job.
"""

__version__ = "0.1.0"
