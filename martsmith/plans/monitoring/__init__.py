"""Monitoring for the mall's tables: freshness, daily anomaly detection, recent time bucket monitors and daily reports."""
