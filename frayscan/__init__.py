"""Fight detection on camera frames with Apache Spark: publish, detect, highlight, monitor and train."""

__version__ = "0.1.0"
