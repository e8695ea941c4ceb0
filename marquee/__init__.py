"""Marquee: a movie-listings warehouse on Apache Spark."""
