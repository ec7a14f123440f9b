"""DataFrame operators of the trusted and refined zones, rankings, quality checks and audits."""
