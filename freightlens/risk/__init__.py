"""Shipment risk scoring, incident analysis and insurance claim analysis."""
