"""Column expressions shared by the jobs: all native, JVM-side Spark functions."""
