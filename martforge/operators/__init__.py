"""The warehouse's models and checks, each a function from DataFrames to a
DataFrame. Nothing here reads or writes storage."""
