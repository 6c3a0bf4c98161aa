"""Text corpus preparation for language model training: filtering, deduplication, mixing, sharding and encoding.

Every operator takes a DataFrame and returns its rows with the results added as new columns. An input
column with the same name as an output column is overwritten; all other columns pass through unchanged.
"""
