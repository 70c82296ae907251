"""Operators that clean, judge, balance and pack text for language-model training."""
