"""Generic operators: flatten, deduplicate, folds, row-wise maps and unions, windows, joins, state."""
