"""Models fitted to billing data: forecasting, risk scoring, price estimation, client segmentation and alerts."""
