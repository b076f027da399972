"""DataFrame-to-DataFrame transformations of the warehouse.

Each function takes DataFrames (and plain parameters) and returns a lazy
DataFrame; nothing here reads or writes storage.
"""
