"""Post-load data validation: profiling, audits, rule violations and the quality gate."""
