"""Column expressions for amount parsing, calendar arithmetic and display formatting."""
