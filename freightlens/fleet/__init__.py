"""Fleet analytics: driver scoring, fuel efficiency, maintenance and regulatory compliance."""
