"""DataFrame -> DataFrame building blocks; column names are parameters
where a caller may want others."""
