"""DataFrame operators: each takes DataFrames and options, returns a DataFrame."""
