"""The crash analyses and jobs, as functions from DataFrames to a DataFrame."""
