"""Online mall data warehouse: staging, slowly changing dimensions, facts, marts and the jobs that load them."""
