"""Bronze, silver and gold tables of personal-activity data, built with Spark."""

__version__ = "0.1.0"
