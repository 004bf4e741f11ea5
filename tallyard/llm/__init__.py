"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

Document operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise, they
return one row per input row, treat null text as empty and pass other columns through; an output
column overwrites an input column of the same name. See README.md in this directory for an overview.
"""
