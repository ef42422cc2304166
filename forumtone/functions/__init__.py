"""Column expressions: text preparation, keys, predicates and indices."""
