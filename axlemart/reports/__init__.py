"""Analytical reports on vehicle safety, efficiency and fuel supply."""
