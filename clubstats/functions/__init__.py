"""Column expressions that parse display text into typed values. Unparseable text returns null."""
