"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Operators select their input columns
explicitly, so extra columns never cause name collisions.
"""
