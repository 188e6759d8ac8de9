"""Operators for preparing language-model training data: each is a Spark job over a text or vector table."""
