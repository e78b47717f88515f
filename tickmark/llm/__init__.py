"""Text preprocessing operators for language model training.

Each operator takes a DataFrame with an integer `doc_id` column and a `text` column. Unless
documented otherwise, all operators handle edge cases the same way:

* Null text is treated as an empty string. Text is never truncated.
* Each input row produces one output row, so empty input produces empty output.
* Rows with the same id and text are duplicates and get the same result. Rows that share only the
  id are distinct documents, ordered by text hash. Null ids sort last.
* Extra columns are ignored regardless of name. Operators that filter or edit documents pass them
  through unchanged.
"""
