"""Column expressions for the shop's business rules. All run in the JVM, with no Python UDFs."""
