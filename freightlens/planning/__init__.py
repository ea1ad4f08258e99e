"""Short-term staffing, inventory and shipping capacity planning."""
