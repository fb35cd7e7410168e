"""End-to-end plans: the promotion baseline job and its variants."""
