"""Table-in, table-out operators; each takes DataFrames and returns a DataFrame."""
