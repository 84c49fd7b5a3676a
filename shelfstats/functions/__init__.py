"""Column expressions that use Spark built-in functions, and date arithmetic for computing their literals."""
