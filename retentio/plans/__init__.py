"""The analyses users call; each is a lazy function over DataFrames."""
