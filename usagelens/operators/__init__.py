"""DataFrame-to-DataFrame operators: normalisers, filters, joins, windows and reports."""
