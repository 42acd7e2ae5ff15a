"""Column expressions shared by the jobs.  All are built-in Spark SQL functions,
so they run inside whole-stage code generation with no Python on executors."""
