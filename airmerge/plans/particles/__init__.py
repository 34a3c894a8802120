"""Aerosol composition, black carbon and particle sizes."""
