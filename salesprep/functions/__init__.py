"""Column expressions for parsing strings into typed values and deriving labels."""
