"""Taxi trip duration prediction: geometry, zones, traffic statistics, road routes and boosted regression."""
