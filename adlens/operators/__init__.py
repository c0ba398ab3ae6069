"""DataFrame-in, DataFrame-out operators over the advertising tables."""
