"""Fraud risk scoring for payment users, based on their operation and transaction logs."""
