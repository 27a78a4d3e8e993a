"""ratelens: rating and review analytics as Spark DataFrame jobs.

The library turns raw rating, catalogue, user, review and stop-word tables into
per-movie, per-genre and per-segment rating statistics, text reports, cleaned
review words, word and label counts, rankings, streaming aggregates and models.
Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters to the scan
and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
