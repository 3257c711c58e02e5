"""Read-only analyses of orders, ledgers, uploads and stored files."""
