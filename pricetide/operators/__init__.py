"""Core transformations of the price monitor. Each takes DataFrames and returns one, without writing any table."""
