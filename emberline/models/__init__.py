"""Statistics and models fitted on historical fleet data."""
