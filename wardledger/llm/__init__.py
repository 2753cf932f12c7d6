"""Text preprocessing operators for LLM training. The rest of the package doesn't import them.

Unless documented otherwise, each operator reads the columns `doc_id` (an integer) and `text`,
ignores all other columns regardless of name, and treats null text as an empty string.
"""
