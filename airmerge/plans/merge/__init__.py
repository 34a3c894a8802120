"""Join the instruments on a common time grid and publish the result."""
