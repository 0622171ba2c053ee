"""Models built on delay history: forecasting, clustering, incident detection, schedule tuning."""
