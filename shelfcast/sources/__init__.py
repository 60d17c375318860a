"""Table readers and writers.

Every reader validates its input against a declared schema and normalises NaN to null, so operators
only need to handle one representation of missing values.
"""
