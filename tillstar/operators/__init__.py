"""Generic DataFrame operators: validation, dense ids, dictionaries, type-2 dimensions, key checks."""
