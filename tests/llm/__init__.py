"""Tests for the training data operators. Set ``TOKENIZER_DIR`` to the directory containing the vocabulary files."""
