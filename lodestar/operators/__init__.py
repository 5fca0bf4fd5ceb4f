"""Composable DataFrame operators: cleaning, imputation, versions, keys, lookups, checks."""
