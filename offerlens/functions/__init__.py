"""Column expressions that normalize listing text, one rule per field and dialect."""
