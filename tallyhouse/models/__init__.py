"""Forecasts and risk scores for the as-of year.

Each model is trained only on facts dated before that year and reports actuals to date alongside
its predictions, so every run doubles as a holdout evaluation.
"""
