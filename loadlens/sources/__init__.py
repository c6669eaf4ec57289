"""Reading inputs and writing the audit's tables."""
