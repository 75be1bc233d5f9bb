"""Jobs that write: loads, uptime write-back, registry, ledger and intake records."""
