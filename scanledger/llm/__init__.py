"""Operators that prepare a text corpus for training a language model.

All take a DataFrame with an integer `doc_id` and a `text` column, and handle edge cases consistently:

- Rows with a null ID are dropped. Rows that share an ID are deduplicated, keeping the text that sorts last.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Other columns are ignored, whatever their names. Operators that rewrite text pass them
  through, unless an output column with the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""
