"""DataFrame operators: filters, zone joins, aggregates, sorts and top-k."""
