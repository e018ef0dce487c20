"""Table-level operators: each takes DataFrames and explicit dates and returns a DataFrame."""
