"""Web-session analytics and customer revenue modelling on Apache Spark."""

__version__ = "0.4.0"
