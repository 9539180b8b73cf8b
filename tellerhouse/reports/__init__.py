"""Control totals and business reports on the transaction fact."""
