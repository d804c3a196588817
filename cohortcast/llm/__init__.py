"""Text corpus preparation for language-model training: filtering, deduplication, search and packing.

The text operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, each row is a separate document even if its id is null or
duplicated, and empty input produces empty output. Output columns overwrite any pass-through columns
with the same name.
"""
