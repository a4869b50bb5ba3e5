"""Corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with ``doc_id`` (long) and ``text`` (string) columns. Unless documented otherwise:

* null text is treated as an empty string, and empty input produces empty output;
* duplicate rows get no special handling;
* other columns are passed through or ignored, and output columns overwrite input columns of the same name.
"""
