"""Engagement, churn, conversion and traffic models. Training runs in Spark; only parameters are collected."""
