"""Column expressions: text handling, blocking predicates, comparators and signatures."""
