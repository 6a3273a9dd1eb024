"""Column expressions: UTC time ranges and durations, CSV field splitting and typing."""
