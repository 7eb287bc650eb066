"""Usage rating: the rating job, the charge ledger and what-if pricing."""
