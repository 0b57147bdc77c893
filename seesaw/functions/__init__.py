"""Row-level column expressions for formulas and text parsing."""
