"""Operators that prepare text for training language models: cleaning, deduplication, scoring and tokenising."""
