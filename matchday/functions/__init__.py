"""Column functions shared by the operators: JSON envelopes, strict casts, display labels."""
