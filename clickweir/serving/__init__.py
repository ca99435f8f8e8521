"""Reading and administering the serving tables."""
