"""Column expressions: each takes and returns `Column`s built from Spark's built-in
functions, so they run inside whole-stage code generation."""
