"""Table operators: DataFrames in, DataFrames out, no driver-side data."""
