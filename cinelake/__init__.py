"""cinelake: a Spark-native film-catalogue lake.

Recorded web-API responses and delimited credit exports are landed in dated raw
folders, cleaned into trusted tables, merged into a refined film model and
queried for one performer or for a whole catalogue.  Every step is a DataFrame
transformation, so Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
