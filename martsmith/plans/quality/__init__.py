"""Data quality for the mall tables: declarative tests, business rules, scores and the builds that depend on them."""
