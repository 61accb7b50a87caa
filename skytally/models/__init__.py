"""Models for forecasting, climate zones, typical conditions and station shift detection."""
