"""Domain-agnostic DataFrame operators that are robust to heavy data skew."""
