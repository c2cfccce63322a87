"""Align signals to common timestamps by pivoting, forward-filling states, filling gaps and interpolating."""
