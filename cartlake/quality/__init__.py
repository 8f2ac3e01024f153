"""Data quality profiling, audits and quarantining for the raw tables."""
