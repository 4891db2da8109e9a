"""Storage-independent transformations that take and return DataFrames."""
