"""txflow: transaction ingestion, enrichment and validation on Spark.

Records arrive as JSON messages on a topic (a Parquet table of
``msg_id, publish_time, value``), from CSV drops and from API fetches.
Each record is enriched from a user and a product lookup and routed by
ordered rules to ``transaction_data`` (accepted) or ``error_logs``
(rejected, with a reason and the original record).  Every step is a
DataFrame-to-DataFrame function, so the same code runs on a batch and on
a Structured Streaming micro-batch.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
