"""DataFrame operators: cleaning, profiling, features, interactions, ranking."""
