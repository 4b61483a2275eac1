"""Category, author and text reports over stored papers."""
