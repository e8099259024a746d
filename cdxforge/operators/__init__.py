"""DataFrame operators: filters, the domain match, top-1 per group, ranges, sketches."""
