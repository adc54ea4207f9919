"""DataFrame transformations. Each takes fleet-wide DataFrames and returns a DataFrame."""
