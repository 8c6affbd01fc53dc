"""Structured Streaming jobs that update tables as pages, increments and messages arrive.

Each function starts its queries and returns them. By default a query processes all available data
and stops; set ``every`` to a trigger interval such as ``"5 minutes"`` to keep it running.

No query uses a watermark: a pull re-reads whole conversations, so a message may arrive months late
and must still be processed. State is therefore retained indefinitely, in a table or in Spark's
state store, and every micro-batch write is idempotent.
"""
