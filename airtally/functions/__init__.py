"""Column-level rules, implemented as native ``Column`` expressions for batch and streaming queries."""
