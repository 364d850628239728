"""Outcome prediction and clustering jobs for crowdfunding campaigns."""
