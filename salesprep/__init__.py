"""Clean, repair, publish and report on point-of-sale records with Apache Spark."""

__version__ = "0.1.0"
