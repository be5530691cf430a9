"""Operators that clean, label and encode text collections for language-model training."""
