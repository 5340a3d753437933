"""Reusable DataFrame operators with no shop-specific logic. Tables and columns are passed as arguments."""
