"""DataFrame-to-DataFrame operators: base tables, constraints, audit, revenue and cohorts."""
