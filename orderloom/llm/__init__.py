"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Operators that run Python in their tasks
require numpy, pyarrow, tokenizers and pyahocorasick on the executors.
"""
