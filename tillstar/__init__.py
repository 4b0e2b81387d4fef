"""tillstar: a retail sales warehouse built on Spark DataFrames.

Loads delivered sales files, quarantines bad rows, normalizes labels into
dictionaries, versions them as type-2 dimensions, loads a star schema in
full or batch by batch, publishes a partitioned Parquet mart and computes
sales reports from it.
"""
