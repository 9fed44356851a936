"""Prediction, segmentation, recommendation and forecasting models trained on the cleaned feeds."""
