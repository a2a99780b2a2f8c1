"""Close operators: ``DataFrame -> DataFrame`` transformations built from Spark expressions."""
