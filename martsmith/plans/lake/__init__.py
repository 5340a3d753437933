"""Cafe data lake tables: an append-only order table, an upserted customer summary, and downstream RFM scores."""
