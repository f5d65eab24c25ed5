"""Column expressions that use Spark built-in functions and run in generated code."""
