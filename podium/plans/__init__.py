"""Table builders, the star schema, KPIs and analyses of the warehouse."""
