"""Column-level functions: payload codecs, loyalty arithmetic and tokenising."""
