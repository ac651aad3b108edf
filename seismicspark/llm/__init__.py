"""Text preprocessing for LLM training: filtering, deduplication, data mixing, tokenization and archive handling.

A documents DataFrame has `doc_id` (long) and `text` (string) columns; some operators also require `source` and `lang`.
All operators handle edge cases consistently:

- All columns are nullable. Null text is treated as an empty string, a null source or language forms its own group, and
  null IDs sort last.
- Duplicate IDs and duplicate rows are allowed.
- Input text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Operators that return documents pass them through, overwriting only their documented
  output columns; operators that return a report ignore them.
"""
