"""Column expressions shared by all jobs. All run natively in the JVM, with no Python UDFs."""
