"""Text corpus preparation for language-model training: deduplication, scoring, filtering, mixing and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, they
preserve all input rows and columns and add output columns, overwriting any of the same name. ``queries`` applies
each operator to a directory of Parquet tables. The rest of the library doesn't depend on this package.
"""
