"""clickflow: clickstream and access-log analytics on Spark DataFrames.

Raw access-log messages become typed clicks; clicks become daily counters per
course and per referring site that stay correct through retries, replays and
late data. Word counts, blocklist filters and wide-column cell writes round out
the toolkit. Every operator is a plain DataFrame -> DataFrame (or Column ->
Column) function, so the same code serves batch tables and Structured
Streaming micro-batches.
"""

__version__ = "0.1.0"
