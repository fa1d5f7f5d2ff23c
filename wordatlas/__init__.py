"""Word frequency analytics by location and time for geotagged posts, built on Spark."""
