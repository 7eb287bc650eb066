"""Billing jobs and revenue reports."""
