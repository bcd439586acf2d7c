"""Jobs that move data between zones, and catalog registration of the zones."""
