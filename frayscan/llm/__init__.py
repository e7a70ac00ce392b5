"""Text corpus preprocessing for language model training: filter, scan, deduplicate, decontaminate, score and pack.

Every operator takes a DataFrame with `doc_id` and `text` columns and follows these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Documents are keyed by both id and text, so ids may be null or non-unique. Null ids sort last.
- Other columns are never read. An input column with the same name as an output column is overwritten.
- Empty input returns an empty DataFrame with the usual output schema.
"""
