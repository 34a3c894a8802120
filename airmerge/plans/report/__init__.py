"""Tables for the campaign report."""
