"""Bronze layer maintenance: reading files, detecting schema drift and archiving."""
