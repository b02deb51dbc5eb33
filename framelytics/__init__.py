"""Object-detection analytics on Spark: from images and camera streams to a star schema and reports."""

__version__ = "0.1.0"
