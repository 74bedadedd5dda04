"""Inputs and outputs: raw line tables, feed readers with quarantine, and text formats."""
