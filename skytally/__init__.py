"""Weather analytics on Spark: live alerts, climate profiles, records and anomaly detection."""

__version__ = "0.1.0"
