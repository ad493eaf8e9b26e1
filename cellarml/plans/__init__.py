"""Named jobs: each takes (spark, table folder, parameters) and returns a DataFrame."""
