"""Jobs that report new counterparties for the anti-corruption compliance review."""
