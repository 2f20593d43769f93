"""Jobs on `orders`, their line items and their customers."""
