"""Column expressions for billing periods, money, client keys and type codes."""
