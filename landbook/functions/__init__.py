"""Column expressions: folio, address line, coordinate text, shares and JSON."""
