"""The jobs. Each query is a function of DataFrames; beside it, a function of
`(spark, data_dir)` reads the folder's tables and runs it."""
