"""Literacy rates, sampling errors, weights and models estimated from harmonized person records."""
