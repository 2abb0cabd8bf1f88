"""Training-data preparation over large document tables: filters, deduplication, sharding, packing and token files.

Every operator takes DataFrames and returns a DataFrame.  Texts are read
whole; a null text counts as an empty one.  Rows that repeat another row in
every column are kept unless an operator's purpose is to remove copies.
"""
