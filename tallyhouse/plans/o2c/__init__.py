"""Order-to-cash (O2C) models that link each order line to its invoices and payments."""
