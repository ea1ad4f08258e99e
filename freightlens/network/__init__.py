"""Freight network analytics: delivery zones, routes, hubs, emissions and lane scorecards."""
