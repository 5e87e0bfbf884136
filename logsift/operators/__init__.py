"""DataFrame operators: cleaning, profiling, features, sampling, metrics, training."""
