"""Skew-resistant Spark execution strategies for joins, ranges, rankings and graphs."""
