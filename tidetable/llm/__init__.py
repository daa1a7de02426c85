"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames and documents how it handles edge cases.
``queries`` applies the operators to a directory of Parquet tables. The rest of the library does
not depend on this package.
"""
