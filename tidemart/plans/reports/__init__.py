"""Reports over the marts: each is a function of DataFrames and literal parameters."""
