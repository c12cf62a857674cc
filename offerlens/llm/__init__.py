"""Operators for preparing training data of language models: each module holds one operator over a table of texts."""
