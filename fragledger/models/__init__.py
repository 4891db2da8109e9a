"""Fitted models and iterative algorithms: ratings, the fight graph, predictions and profiles."""
