"""Column expressions shared by all operators. They use only built-in Spark functions, with no UDFs."""
