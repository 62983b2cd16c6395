"""Weekly timecard reports, burst by second-level leader."""
