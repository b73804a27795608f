"""DataFrame-in, DataFrame-out operators of the equity build."""
