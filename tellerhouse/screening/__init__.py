"""Fraud screening: resolve each transaction's card owner and evaluate the fraud rules."""
