"""Model training and evaluation. Only summaries and weights are collected to the driver."""
