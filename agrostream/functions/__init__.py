"""Column builders: every function here returns a ``pyspark.sql.Column`` made only of
built-in expressions, so it runs inside whole-stage code generation."""
