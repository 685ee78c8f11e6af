"""Supervised learning: feature engineering, regression, classification, evaluation and explainability."""
