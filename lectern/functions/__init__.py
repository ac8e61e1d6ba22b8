"""Column expressions shared by the workloads; all run inside Spark's generated code."""
