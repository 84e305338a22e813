"""Training-corpus preparation: tokens, chat text, filters, duplicates, mixing and packing."""
