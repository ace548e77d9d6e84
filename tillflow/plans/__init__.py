"""Domain plans: decoding, deduplication, validation, rewards, sales reports, changelog and text reports.

Each plan is a DataFrame -> DataFrame function over topic records, landed lines or typed tables.
"""
