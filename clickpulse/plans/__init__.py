"""Ready-made jobs that read a folder of tables and return a result DataFrame."""
