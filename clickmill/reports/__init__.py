"""Reports and audits. Each takes DataFrames and returns a DataFrame."""
