"""DataFrame -> DataFrame operators: parsing, filters, projections, scoring, aggregation."""
