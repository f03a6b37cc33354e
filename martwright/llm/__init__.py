"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and scoring.

All operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Operators that return results keyed by ID drop rows with a null ``doc_id``, since those cannot be referenced.
* Other columns are never read. A column added by an operator replaces any input column with the same name.
* Empty input produces an empty result with the usual output schema.
"""
