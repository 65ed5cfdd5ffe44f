"""Prepare a text corpus for language-model training: filter, deduplicate, mix, encode, shard.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they handle edge cases as follows:

- Null text is treated as an empty string. Long texts are never truncated.
- Each input row produces one output row, so empty input produces an empty result.
- Rows with the same id and text count as a single document, and each row receives its result.
- Rows with the same id but different texts are distinct documents. Null ids sort last.
- Other columns are passed through, unless a result column of the same name overwrites them.
"""
