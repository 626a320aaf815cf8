"""Column expressions: UTC time, exact means, JSON payloads and deterministic random values."""
