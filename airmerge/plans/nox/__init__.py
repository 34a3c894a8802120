"""NO and NO2 analyses: noise, detection, background levels and enhancements."""
