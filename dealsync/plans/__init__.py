"""Business rules as DataFrame transformations; nothing here modifies persisted state."""
