"""DataFrame operators: repair, scoring, ranking, profiling, folds and the forecast pool."""
