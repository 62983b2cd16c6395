"""Monthly account reconciliations, sourced from a long-format dashboard export."""
