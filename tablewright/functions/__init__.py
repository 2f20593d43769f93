"""Column expressions. Malformed values become null instead of failing the job, regardless of ANSI mode."""
