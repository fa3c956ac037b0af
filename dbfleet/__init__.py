"""dbfleet: fleet telemetry analytics, data protection, change capture and table
maintenance for many database servers, as Spark DataFrame jobs."""

__version__ = "0.1.0"
