"""Customer master data: the shared dimension of current customers and its change history."""
