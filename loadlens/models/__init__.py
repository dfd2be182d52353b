"""Statistical and machine learning models for cleaned readings."""
