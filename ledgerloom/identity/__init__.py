"""Identity resolution: link client numbers that belong to the same person or share accounts."""
