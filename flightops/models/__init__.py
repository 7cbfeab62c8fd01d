"""Models: boosted trees, recursive and seasonal forecasts, attributions."""
