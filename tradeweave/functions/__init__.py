"""Column functions: strict JSON trade decoding, date parsing and JSON encoding."""
