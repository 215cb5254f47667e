"""Clustering, risk, forecasting and recommendation models.

Models with a cutoff train and predict using only invoice lines before it. Later lines supply only
the actual outcome reported alongside each prediction, so every run is also a backtest.
"""
