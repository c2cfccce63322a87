"""Per-device analysis of states, setpoint excursions, faults and beam scans."""
