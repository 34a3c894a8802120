"""Classification of air masses as stratospheric, smoke or background."""
