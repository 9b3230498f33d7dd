"""clipstat: media-platform analytics as Spark DataFrame jobs.

The package turns the raw tables of a video platform (daily video crawls, view
counters, channel crawls, crawl-result messages, taxonomy and word lists) into
keyword rankings, related-word tables, category assignments, token indexes and
maintained service tables.  Every job is a declarative DataFrame plan, so that
Catalyst prunes columns, pushes filters into the Parquet scan and picks the
join strategy, and the same code runs on a laptop or on a large cluster.

Sub-packages
    sources    reading the raw tables and the small configuration tables
    functions  Column -> Column helpers (text cleaning, token decoding, dates, messages)
    operators  DataFrame -> DataFrame building blocks (dedupe, ranking, upserts, ...)
    streaming  Structured Streaming drains of the crawl-result topic
    plans      end-to-end jobs that read a table folder and return a result
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
