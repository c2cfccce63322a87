"""Text corpus preprocessing for language model training.

The operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. Null
text is treated as empty, and text is never truncated. Other columns never affect the result,
regardless of their names. Each operator documents how it handles null and duplicate ids.
"""
