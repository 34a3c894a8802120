"""Flight track jobs: positions, map geometry and sampling coverage."""
