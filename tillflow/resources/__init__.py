"""Packaged resources: the Avro schema of a published line item."""
