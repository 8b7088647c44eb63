"""Jobs that track order payment status and timing."""
