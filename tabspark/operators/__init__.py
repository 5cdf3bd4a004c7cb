"""DataFrame-to-DataFrame operators: cleaning, profiling, splitting, features, models, evaluation."""
