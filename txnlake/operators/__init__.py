"""Generic DataFrame operators with no transaction-specific logic. All of them handle key skew."""
