"""Operators over DataFrames: cleaning, exploration, ordered series and sketches."""
