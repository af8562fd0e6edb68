"""Prepare text corpora for language model training: filtering, deduplication, mixing, packing and storage.

The operators take a DataFrame with `doc_id` and `text`, or with `vec_id`, `embedding` and `label`. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- Each row is a separate document, including duplicate rows and rows with a null ID.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored, so their names cannot collide. Document filters pass them through unchanged.
"""
