"""Forecasting jobs: next quarter's bookings, and each customer's churn and expansion probabilities."""
