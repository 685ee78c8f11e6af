"""Text operators for page processing, term analysis, search evaluation, topic modelling and language model training data."""
