"""Operators that prepare text, chat and vector tables for model training."""
