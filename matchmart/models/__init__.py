"""Ratings, forecasts, player similarity and transfer recommendations."""
