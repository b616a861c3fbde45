"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Its operators follow these conventions:

- Null text is treated as an empty string, and text is always processed in full, whatever its length.
- Operators that add columns overwrite input columns with the same name and preserve all others.
- Reused DataFrames are checkpointed to `spark.checkpoint.dir`, so that losing an executor only
  requires rerunning its in-flight tasks.
"""
