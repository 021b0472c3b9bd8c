"""Models that predict payment behaviour, suggest vendor categories and rank invoices for review."""
