"""Operators that prepare a text corpus for training a language model.

They take documents with `doc_id` and `text` columns, and follow these rules unless documented otherwise:

- Null text is treated as empty, and input text is never truncated. An empty table produces an empty result.
- Other columns never affect the result. Operators that add columns to their input overwrite any with the same name.
- Operators that evaluate each text independently process every row the same way, even if its id is null or duplicated.
- Operators that compare documents leave rows with a null id unchanged. Rows with the same id and text count as one
  document rather than as duplicates of each other, and each receives that document's result.
"""
