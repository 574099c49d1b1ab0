"""Column expressions: review tokens and the keyword flag, XML fields, typed casts with checks."""
