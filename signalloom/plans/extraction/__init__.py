"""Extract rows from the archive by name, entity keys, run, group or stored request."""
