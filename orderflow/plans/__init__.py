"""Datasets: silver cleaning, gold aggregates, marts, reports, checks and audits."""
