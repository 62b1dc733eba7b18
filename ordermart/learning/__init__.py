"""ML models trained on marketplace history: risk scores, forecasts, segments, recommendations and topics."""
