"""Reports on team schedules and strength."""
