"""Reports on booked transactions.

Amounts are signed decimals, and all statuses and currencies are included. Rows with a null amount are counted
but excluded from sums and averages. Strings are compared exactly, so a padded account id is a separate account.
"""
