"""Pure-Python, row-by-row reference implementations of the business rules, used as test oracles."""
