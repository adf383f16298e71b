"""Building blocks: filters, joins, aggregates, the percentile rank rule and ordering."""
