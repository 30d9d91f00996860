"""Reading and registering the banking tables."""
