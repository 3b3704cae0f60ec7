"""Film rental analytics: sales star schema, revenue cube, inventory, accounts and film catalog."""
