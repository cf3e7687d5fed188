"""Fitting, validating and explaining regression models.

This package operates on *examples*: a DataFrame with a unique ``key``, a ``features`` array,
a ``target``, and a ``part`` number identifying the fold or data split that the row belongs to.
"""
