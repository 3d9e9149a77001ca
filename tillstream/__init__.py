"""Alerts, history and revenue reporting for an online shop's sales, on Apache Spark."""
