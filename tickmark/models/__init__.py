"""Models fitted to ledger data: risk scores, anomaly detection, account suggestions and trends."""
