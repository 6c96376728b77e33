"""Inventory reports built from staged or live stock counts. Conflicting counts resolve to the minimum."""
