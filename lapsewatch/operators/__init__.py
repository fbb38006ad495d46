"""DataFrame operators, from skew-safe building blocks to features, sampling and metrics."""
