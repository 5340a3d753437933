"""Cafe chain pipelines that build tested order and customer marts from CSV exports, on a schedule or on arrival."""
