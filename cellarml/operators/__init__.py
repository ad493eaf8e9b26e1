"""DataFrame operators: curation, splitting, features, scoring, metrics, profiling, runs."""
