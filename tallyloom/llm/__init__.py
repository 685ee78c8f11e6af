"""Operators that turn raw text, web pages and chat logs into training data for language models.

Nothing else in Tallyloom imports this package. ``jobs`` applies the operators to the standard tables.
"""
