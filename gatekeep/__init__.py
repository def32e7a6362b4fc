"""gatekeep: event gate check-in analytics and bag inventory reconciliation on Spark."""

__version__ = "0.1.0"
