"""Domain-independent query plan patterns that tolerate data skew and executor loss."""
