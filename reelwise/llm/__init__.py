"""Text corpus preparation for LLM training. The rest of the library does not depend on it.

Operators read only their documented input columns and ignore all others, regardless of name.
Filters preserve every input column. Null ids sort last, and null text is treated as empty.
An empty input produces an empty result.
"""
