"""Sources: streams and tables of files and topics (Kafka, or Parquet folders in its record layout)."""
