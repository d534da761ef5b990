"""Plans: the queries, each a function of (spark, data_dir, options) returning a DataFrame."""
