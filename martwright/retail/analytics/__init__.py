"""Analyses of site activity, retention, churn, categories and customer identity."""
