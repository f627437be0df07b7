"""Reports, listings, audits, ledger changes, the categorizer and sales analytics."""
