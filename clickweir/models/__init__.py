"""Models trained on clickstream hits: purchase propensity, recommendations, visitor segmentation and view forecasting."""
