"""Models trained on the clean orders and the ledger."""
