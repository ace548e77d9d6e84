"""tillflow: retail point-of-sale analytics on Spark DataFrames and Structured Streaming.

The library decodes invoice records (JSON, CSV, Avro), flattens invoices into
line items, computes loyalty notifications and running customer rewards,
counts words in text streams, and offers the streaming building blocks those
jobs need: file and topic sources, exactly-once sinks, deduplication,
event-time windows, stream joins and user-defined state.

Every transform is a ``DataFrame -> DataFrame`` function that works on batch
and streaming input alike; sources, sinks and triggers live apart from them.
"""

__version__ = "0.1.0"
