"""airstar: Spark-native processing of published air-traffic statistical cubes.

The library reads long-format cubes (one observation per row, every dimension as a
Spanish label, an English label and a code), profiles and validates them, builds a
star schema of airports, territories, movements and services, loads the traffic
facts and derives map-ready route tables. Every step is a DataFrame transformation,
so Catalyst plans it and the cluster runs it.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
