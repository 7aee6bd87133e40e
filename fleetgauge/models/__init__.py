"""Models trained on request data for prediction, forecasting, clustering and incident detection."""
