"""DataFrame operators: bars, rolling statistics, feature profiles, signals, profiling, sampling, metrics."""
