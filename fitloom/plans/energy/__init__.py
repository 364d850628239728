"""Household energy jobs: appliance consumption prediction and spike alerts."""
