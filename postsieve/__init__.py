"""Build, verify, publish and apply lists of disposable email domains with Spark."""

__version__ = "0.1.0"
