"""DataFrame -> DataFrame operators: extracts, features, imputation, quality
checks, ledger checks and profiling."""
