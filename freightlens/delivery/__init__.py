"""Delivery analytics: on-time performance, weather, transit-time models and parcel tracking."""
